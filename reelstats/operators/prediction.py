"""Rating prediction: ridge regression on director rank and genre counts.

Features, as the catalogue's regression defines them:

* the director's frequency rank among the regression's films (most frequent
  is 0, ties by name in code-point order), used as one number. The ranks are
  a distributed table (``director_index``) joined onto the films, so no list
  of directors is gathered on the driver;
* per genre name, how often the tag occurs on the film (``CountVectorizer``;
  its vocabulary is bounded by the number of genres).

Both are fitted on all regression films before the split. A film trains
when a seeded multiplicative hash of its id falls below 80% of 2**32, so
the split is the same under any partitioning or row order. The model is
Spark ML's ``LinearRegression`` with ``regParam=0.3`` and no L1 part, solved
step by step until it no longer moves.

Genre lists are built from (film, tag, count) rows, so a tag repeated
many times on one film is one row in the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import in_rating_range
from reelstats.functions.ids import small_positions, with_positions

SPLIT_SEED = 42
# Multiplier of the split hash (Knuth's multiplicative constant) and the
# training bound, 0.8 * 2**32.
SPLIT_MULTIPLIER = 2654435761
SPLIT_MODULUS = 2 ** 32
SPLIT_TRAIN_BOUND = 3435973837
REG_PARAM = 0.3
MAX_ITER = 1000
TOLERANCE = 1e-12


def regression_films(movies: DataFrame) -> DataFrame:
    """Films with a non-empty director and a rating in 0..10."""
    return (movies.where(F.col("director").isNotNull() & (F.col("director") != "")
                         & in_rating_range("rating"))
            .select("movie_id", "director", "rating"))


def genre_tag_counts(genres: DataFrame) -> DataFrame:
    """(movie_id, genre, tag_count) for non-NULL films; NULL and '' tags become NULL."""
    tag = F.when(F.col("genre") != "", F.col("genre"))
    return (genres.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id", tag.alias("genre"))
            .agg(F.count(F.lit(1)).alias("tag_count")))


def genres_per_movie(genres: DataFrame) -> DataFrame:
    """Each film's tags as a sorted list with repeats; all-blank films get []."""
    counts = genre_tag_counts(genres)
    pairs = F.collect_list(F.when(F.col("genre").isNotNull(),
                                  F.struct("genre", "tag_count")))
    lists = counts.groupBy("movie_id").agg(pairs.alias("_pairs"))
    expanded = F.flatten(F.transform(
        "_pairs", lambda p: F.array_repeat(p["genre"], p["tag_count"].cast("int"))))
    return lists.select("movie_id", F.array_sort(expanded).alias("genres"))


def movie_genre_join(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Regression films with their genre lists (films without tag rows drop out)."""
    return regression_films(movies).join(genres_per_movie(genres), "movie_id").select(
        "movie_id", "director", "rating", "genres")


def director_index(joined: DataFrame) -> DataFrame:
    """Directors numbered by frequency among the regression films, from 0."""
    counts = joined.groupBy("director").agg(F.count(F.lit(1)).alias("film_rows"))
    ranked = with_positions(counts, [F.desc("film_rows"), F.asc("director")],
                            name="director_index", start=0)
    return ranked.select("director", F.col("director_index").cast("int"), "film_rows")


def genre_features(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per regression film and distinct tag: the tag's count on the film."""
    films = regression_films(movies).select("movie_id")
    return (genre_tag_counts(genres).where(F.col("genre").isNotNull())
            .join(films, "movie_id", "left_semi")
            .select("movie_id", "genre", F.col("tag_count").alias("term_count")))


def split_hash(id_col: str = "movie_id", seed: int = SPLIT_SEED) -> F.Column:
    """``((id + seed) * M) mod 2**32`` in exact arithmetic."""
    return F.pmod((F.col(id_col).cast("decimal(20,0)") + F.lit(seed)) * F.lit(SPLIT_MULTIPLIER),
                  F.lit(SPLIT_MODULUS).cast("decimal(20,0)"))


def split_column(id_col: str = "movie_id", seed: int = SPLIT_SEED) -> F.Column:
    """'train' or 'test' by the film's hash."""
    return F.when(split_hash(id_col, seed) < F.lit(SPLIT_TRAIN_BOUND), "train").otherwise("test")


def train_test_split(joined: DataFrame) -> DataFrame:
    return joined.select("movie_id", split_column().alias("split"))


def feature_pipeline(tags: int) -> Pipeline:
    """Counts of all ``tags`` distinct genres, assembled after the director rank into one vector."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="genres", outputCol="genre_vector", vocabSize=max(tags, 1)),
        VectorAssembler(inputCols=["director_index", "genre_vector"], outputCol="features"),
    ])


def with_director_rank(films: DataFrame, ranks: DataFrame) -> DataFrame:
    """Attach each film's director rank (as a double feature).

    An equi-join on the director: the rank table has one row per director,
    so adaptive execution broadcasts it when it is small and otherwise
    splits a hot director's films across tasks.
    """
    return films.join(ranks.select("director", F.col("director_index").cast("double")),
                      "director")


def fit_regression(train: DataFrame) -> LinearRegressionModel:
    """Ridge regression by one iterative solver, whatever the number of features.

    The solver scales the penalty by the ratings' sample deviation; the factor
    turns that into the deviation over all rows, which the closed form uses.
    """
    rows = train.count()
    model = LinearRegression(featuresCol="features", labelCol="rating", predictionCol="prediction",
                             solver="l-bfgs", maxIter=MAX_ITER, tol=TOLERANCE, elasticNetParam=0.0,
                             regParam=REG_PARAM * ((rows - 1) / rows) ** 0.5 if rows else REG_PARAM).fit(train)
    if model.hasSummary and model.summary.totalIterations >= MAX_ITER:
        raise RuntimeError(f"the regression has not converged after {MAX_ITER} iterations")
    return model


class RatingModel:
    """The fitted director ranks, feature pipeline and regression, with the split rows."""

    def __init__(self, movies: DataFrame, genres: DataFrame):
        joined = movie_genre_join(movies, genres).persist(StorageLevel.MEMORY_AND_DISK)
        self.director_ranks = director_index(joined).select("director", "director_index")
        ranked = with_director_rank(joined, self.director_ranks)
        tags = joined.select(F.explode("genres")).distinct().count()
        self.features: PipelineModel = feature_pipeline(tags).fit(ranked)
        rows = (self.features.transform(ranked).withColumn("split", split_column())
                .persist(StorageLevel.MEMORY_AND_DISK))
        self.train = rows.where(F.col("split") == "train")
        self.test = rows.where(F.col("split") == "test")
        self.regression: LinearRegressionModel = fit_regression(self.train)
        self.joined = joined
        self._cached = [joined, rows]

    def release(self) -> None:
        """Drop the cached training rows once the results have been written."""
        for df in self._cached:
            df.unpersist()

    def predictions(self) -> DataFrame:
        """Test films: actual rating and prediction rounded half-up to 0.1."""
        return score(self.regression, self.test)

    def metrics(self) -> DataFrame:
        s = self.regression.summary
        return self.joined.sparkSession.createDataFrame(
            [("R2", float(s.r2)), ("RMSE", float(s.rootMeanSquaredError))],
            "metric string, value double")

    def coefficients(self) -> DataFrame:
        """Coefficients by feature name; the list is model-sized (1 + genres)."""
        vocab = self.features.stages[0].vocabulary
        names = ["director_index"] + [f"genre:{g}" for g in vocab]
        values = [float(v) for v in self.regression.coefficients.toArray()]
        rows = list(zip(names, values)) + [("intercept", float(self.regression.intercept))]
        return self.joined.sparkSession.createDataFrame(rows, "feature string, coefficient double")


def coefficient_drift(previous: DataFrame | None, current: DataFrame) -> DataFrame:
    """Per feature: previous and current coefficient and the change.

    A feature present in one model only has NULL on the other side; with no
    previous model every previous value is NULL.
    """
    now = current.select("feature", F.col("coefficient").alias("current"))
    if previous is None:
        return now.select("feature", F.lit(None).cast("double").alias("previous"), "current",
                          F.lit(None).cast("double").alias("change"))
    before = previous.select("feature", F.col("coefficient").alias("previous"))
    return (before.join(now, "feature", "full_outer")
            .select("feature", "previous", "current",
                    (F.col("current") - F.col("previous")).alias("change")))


def score(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "movie_id", F.col("rating").alias("actual_rating"),
        F.round("prediction", 1).alias("predicted_rating"))


def unrated_films(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie_id, director, genres) of films with a director and a tag row, but no valid rating."""
    unrated = movies.where(F.col("director").isNotNull() & (F.col("director") != "") & ~F.coalesce(
        in_rating_range("rating"), F.lit(False)))
    return unrated.join(genres_per_movie(genres), "movie_id").select("movie_id", "director", "genres")


def unrated_film_predictions(model: RatingModel, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie_id, known_director, predicted_rating) of every film without a valid rating.

    A director whom the model doesn't know ranks behind all others; tags that
    it doesn't know add nothing. Predictions are rounded to 0.1, not clamped.
    """
    ranks = model.director_ranks.select("director", F.col("director_index").cast("double"))
    films = unrated_films(movies, genres).join(ranks, "director", "left")
    known = films.withColumn("known_director", F.col("director_index").isNotNull()).withColumn(
        "director_index", F.coalesce("director_index", F.lit(float(model.director_ranks.count()))))
    return model.regression.transform(model.features.transform(known)).select(
        "movie_id", "known_director", F.round("prediction", 1).alias("predicted_rating"))


def prediction_error_by_genre(predictions: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean absolute error of the rounded predictions per distinct tag."""
    tags = genre_tag_counts(genres).where(F.col("genre").isNotNull()).select("movie_id", "genre")
    err = F.abs(F.col("predicted_rating") - F.col("actual_rating"))
    return (predictions.join(tags, "movie_id").groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"), F.avg(err).alias("mae")))


def first_predictions(predictions: DataFrame, n: int = 100) -> DataFrame:
    top = predictions.orderBy("movie_id").limit(n)
    return small_positions(top, [F.asc("movie_id")]).select(
        "position", "movie_id", "actual_rating", "predicted_rating")


def save_models(model: RatingModel, folder: str) -> tuple[str, str, str]:
    """Save the director ranks, the feature pipeline and the regression.

    ``folder`` must be new: nothing is overwritten.
    """
    ranks_path = f"{folder}/director_ranks"
    features_path, regression_path = f"{folder}/feature_model", f"{folder}/regression_model"
    model.director_ranks.write.mode("errorifexists").parquet(ranks_path)
    model.features.write().save(features_path)
    model.regression.write().save(regression_path)
    return ranks_path, features_path, regression_path


def reload_and_score(joined: DataFrame, ranks_path: str, features_path: str,
                     regression_path: str) -> DataFrame:
    """Score the test films with models loaded back from storage."""
    spark = joined.sparkSession
    ranks = spark.read.parquet(ranks_path)
    features = PipelineModel.load(features_path)
    reg = LinearRegressionModel.load(regression_path)
    test = features.transform(with_director_rank(joined, ranks)).where(split_column() == "test")
    return score(reg, test).select("movie_id", "predicted_rating")


_GENRE_LISTS_SQL = """
SELECT movie_id,
       list_sort(coalesce(list(genre) FILTER (WHERE genre IS NOT NULL AND genre <> ''),
                          []::VARCHAR[])) AS genres
FROM movie_genres WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

GENRES_PER_MOVIE_SQL = _GENRE_LISTS_SQL

MOVIE_GENRE_JOIN_SQL = f"""
SELECT m.movie_id, m.director, m.rating, g.genres
FROM movies m JOIN ({_GENRE_LISTS_SQL}) g ON g.movie_id = m.movie_id
WHERE m.director IS NOT NULL AND m.director <> '' AND isfinite(m.rating)
  AND m.rating >= 0 AND m.rating <= 10
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT movie_id,
       CASE WHEN ((h % 4294967296) + 4294967296) % 4294967296 < 3435973837
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT movie_id, (CAST(movie_id AS HUGEINT) + 42) * 2654435761 AS h
      FROM ({MOVIE_GENRE_JOIN_SQL}))
"""

DIRECTOR_INDEX_SQL = f"""
SELECT director, CAST(row_number() OVER (ORDER BY film_rows DESC, director COLLATE C) - 1 AS INTEGER)
       AS director_index, film_rows
FROM (SELECT director, count(*) AS film_rows FROM ({MOVIE_GENRE_JOIN_SQL}) GROUP BY director)
"""

GENRE_FEATURES_SQL = f"""
SELECT j.movie_id, g.genre, count(*) AS term_count
FROM ({MOVIE_GENRE_JOIN_SQL}) j JOIN movie_genres g ON g.movie_id = j.movie_id
WHERE g.genre IS NOT NULL AND g.genre <> ''
GROUP BY 1, 2
"""
