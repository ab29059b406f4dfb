"""Schemas of the catalogue tables and of the published results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("director", T.StringType()),
    T.StructField("screenwriter", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("synopsis", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("detail_url", T.StringType()),
    T.StructField("video_url", T.StringType()),
])

MOVIE_ACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("actor", T.StringType()),
])

MOVIE_GENRES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre", T.StringType()),
])

MOVIE_REVIEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("review_content", T.StringType()),
    T.StructField("user_rating", T.DoubleType()),
    T.StructField("review_time", T.TimestampType()),
])

CATALOGUE = {
    "movies": MOVIES,
    "movie_actors": MOVIE_ACTORS,
    "movie_genres": MOVIE_GENRES,
    "movie_reviews": MOVIE_REVIEWS,
}

TABLE_COLUMNS = {name: [f.name for f in schema.fields] for name, schema in CATALOGUE.items()}
TABLE_COLUMNS["export_lines"] = ["line_id", "file", "line"]
TABLE_COLUMNS["upload_files"] = ["file_id", "target", "file_name", "body"]

# Key column of each catalogue table.
CATALOGUE_KEYS = {"movies": "movie_id", "movie_actors": "id",
                  "movie_genres": "id", "movie_reviews": "id"}

# The six published result tables: schema and key columns.
RESULTS = {
    "yearly_rating": (T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType())]), ["year"]),
    "director_stats": (T.StructType([
        T.StructField("director", T.StringType()),
        T.StructField("movie_count", T.LongType()),
        T.StructField("avg_rating", T.DoubleType())]), ["director"]),
    "genre_count": (T.StructType([
        T.StructField("genre", T.StringType()),
        T.StructField("count", T.LongType())]), ["genre"]),
    "user_rating_dist": (T.StructType([
        T.StructField("rating_bin", T.DoubleType()),
        T.StructField("count", T.LongType())]), ["rating_bin"]),
    "movie_clusters": (T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_count", T.IntegerType()),
        T.StructField("cluster", T.IntegerType())]), ["movie_id"]),
    "rating_predictions": (T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("actual_rating", T.DoubleType()),
        T.StructField("predicted_rating", T.DoubleType())]), ["movie_id"]),
}

MODEL_METRICS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by position: rename, then cast each column."""
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select(*[renamed[f.name].cast(f.dataType).alias(f.name)
                            for f in schema.fields])
