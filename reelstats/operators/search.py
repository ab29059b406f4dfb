"""The index behind a film search box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.config import fresh_dir

# A Han character, or a run of other letters and decimal digits.
WORD = r"([\p{L}\p{Nd}&&\p{IsHan}]|[\p{L}\p{Nd}&&[^\p{IsHan}]]+)"
# How soon further occurrences of a word stop adding to the score, and how much a long text counts against it.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def film_words(movies: DataFrame, actors: DataFrame) -> DataFrame:
    """(movie_id, word, occurrences) of every film's name, director, synopsis and credits."""
    def words(text: str) -> F.Column:
        return F.explode(F.transform(F.regexp_extract_all(text, F.lit(WORD), 1), F.lower)).alias("word")
    own = movies.select("movie_id", F.explode(F.array("movie_name", "director", "synopsis")).alias("text"))
    cast = actors.select("movie_id", F.col("actor").alias("text")).join(movies.select("movie_id"), "movie_id", "left_semi")
    return (own.union(cast).where(F.col("text").isNotNull()).select("movie_id", words("text"))
            .groupBy("movie_id", "word").agg(F.count(F.lit(1)).alias("occurrences")))


def film_search_index(movies: DataFrame, actors: DataFrame) -> DataFrame:
    """(word, movie_id, occurrences, score): the films that a word finds, and how strongly.

    The score (BM25) is high for a word that few films have and that is frequent
    in a film's text for its length. Words are counted per film before anything is joined.
    """
    spark, path = movies.sparkSession, fresh_dir(movies.sparkSession, "film_words")
    film_words(movies, actors).write.parquet(path)
    found = spark.read.parquet(path)
    sizes = found.groupBy("movie_id").agg(F.sum("occurrences").alias("size"))
    films, mean = sizes.agg(F.count(F.lit(1)), F.avg("size")).first()
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("films"))
    times, n = F.col("occurrences"), F.col("films")
    length = F.lit(1 - LENGTH_WEIGHT) + F.lit(LENGTH_WEIGHT) * F.col("size") / F.lit(mean or 1.0)
    score = (F.log(1 + (F.lit(films) - n + 0.5) / (n + 0.5)) * F.lit(SATURATION + 1) * times
             / (times + F.lit(SATURATION) * length))
    return found.join(sizes, "movie_id").join(spread, "word").select("word", "movie_id", "occurrences", score.alias("score"))
