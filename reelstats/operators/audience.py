"""What is known from reviewers' scores: score histories, adjusted scores and recommendations."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, shared_dir
from reelstats.functions import exact_sum, exact_value, in_rating_range, utrim
from reelstats.functions.ids import with_positions
from reelstats.functions.sqltext import in_range_sql, trimmed_or_null_sql
from reelstats.operators.solver import solve_shared

# Squared offsets weigh as much as so many reviews.
OFFSET_PENALTY = 5.0
FACTORS, FACTOR_PENALTY, ROUNDS, SEED = 10, 0.1, 15, 7
# Reviewers and films are compared in blocks of at most so many each, and so many pairs at once.
REVIEWER_BLOCK, FILM_BLOCK, PAIRS = 16384, 65536, 1 << 22
# Few reviewers are dealt into so many blocks, to keep all cores busy.
LEAST_CROWDS = 16


def scored_reviews(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """(movie_id, user_name, n, total): counts and sums of valid scores of known films by named reviewers."""
    named = F.col("user_name").isNotNull() & (utrim("user_name") != "")
    return (reviews.where(named & in_rating_range("user_rating"))
            .groupBy("movie_id", "user_name").agg(F.count(F.lit(1)).alias("n"), exact_sum("user_rating").alias("total"))
            .join(movies.select("movie_id").distinct(), "movie_id", "left_semi"))


def _known_before(scores: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add number and mean of the ``key``'s scores of strictly earlier moments.

    Earlier days are added up per day, and only the scores of one day are put in
    order together, so a film with a large part of all reviews is dealt to many tasks.
    """
    days = scores.groupBy(key, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("exact").alias("total"))
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(key, "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    before = days.select(key, "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before")
                                       for c in ("n", "total")])
    n = F.col("n_before") + F.col("n_today")
    total = F.col("total_before") + F.coalesce("total_today", F.lit(0))
    return (scores.withColumns({"n_today": F.count(F.lit(1)).over(same_day), "total_today": F.sum("exact").over(same_day)})
            .join(before, [key, "day"])
            .withColumns({f"{prefix}_reviews_before": n, f"{prefix}_avg_before": F.when(n > 0, total.cast("double") / n)})
            .drop("n_today", "total_today", "n_before", "total_before"))


def score_history_features(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each valid score with what was known of its film and reviewer before it was posted.

    Of reviews scraped more than once the one with the smallest id counts. Reviews posted at
    the same moment don't see each other.
    """
    valid = reviews.where(in_rating_range("user_rating") & F.col("review_time").isNotNull() & (utrim("user_name") != ""))
    text = [F.xxhash64("review_content").alias("h1"), F.xxhash64(F.lit("text"), "review_content").alias("h2"),
            F.col("review_content").isNull().alias("h3")]
    scores = (valid.groupBy("movie_id", "user_name", "user_rating", "review_time", *text).agg(F.min("id").alias("id"))
              .join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
              .select("id", "movie_id", "user_name", "user_rating", exact_value("user_rating").alias("exact"),
                      F.unix_micros("review_time").alias("moment"), F.unix_date(F.to_date("review_time")).alias("day")))
    known = _known_before(_known_before(scores, "movie_id", "film"), "user_name", "user")
    return known.select("id", "movie_id", "user_name", "user_rating", "film_reviews_before", "film_avg_before",
                        "user_reviews_before", "user_avg_before")


_EARLIER_SQL = "ORDER BY review_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"


def _mean_sql(window: str) -> str:
    total = f"sum(CAST(user_rating AS DECIMAL(28,6))) OVER {window}"
    return f"CAST({total} AS DOUBLE) / nullif(count(*) OVER {window}, 0)"


SCORE_HISTORY_FEATURES_SQL = f"""
WITH counting AS (
  SELECT min(id) AS id, movie_id, user_name, user_rating, review_time FROM movie_reviews
  WHERE {in_range_sql('user_rating')} AND review_time IS NOT NULL AND {trimmed_or_null_sql('user_name')} IS NOT NULL
    AND movie_id IN (SELECT movie_id FROM movies)
  GROUP BY movie_id, user_name, user_rating, review_time, review_content)
SELECT id, movie_id, user_name, user_rating,
       count(*) OVER film AS film_reviews_before, {_mean_sql('film')} AS film_avg_before,
       count(*) OVER reviewer AS user_reviews_before, {_mean_sql('reviewer')} AS user_avg_before
FROM counting
WINDOW film AS (PARTITION BY movie_id {_EARLIER_SQL}), reviewer AS (PARTITION BY user_name {_EARLIER_SQL})
"""


def adjusted_film_scores(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """(movie_id, reviews, avg_user_rating, adjusted_score) of every film with a valid score.

    A score is the mean of all, plus an offset of the film, plus one of the
    reviewer, plus an error. The offsets minimise the squared errors plus 5 times
    the squared offsets; the adjusted score leaves the reviewer's out. With the
    reviewers' offsets expressed by the films', one system for the films is left, in
    which a reviewer pulls the films they scored together.
    """
    spark, path = movies.sparkSession, fresh_dir(movies.sparkSession, "film_scores")
    scored_reviews(movies, reviews).write.parquet(path)
    # Names repeat, so the file is much smaller than its rows: never broadcast them.
    scores = spark.read.parquet(path).hint("merge")
    total, n = scores.agg(F.sum("total"), F.sum("n")).first()
    mean = float(total / n) if n else 0.0
    above = F.sum("total").cast("double") - F.lit(mean) * F.sum("n")
    reviewers = scores.groupBy("user_name").agg((F.lit(1.0) / (F.sum("n") + OFFSET_PENALTY)).alias("pull"), above.alias("above"))
    ties = scores.join(reviewers, "user_name").select(
        F.col("movie_id").alias("key"), F.col("user_name").alias("group"), F.col("n").cast("double").alias("weight"),
        "pull", (F.col("n") * F.col("pull") * F.col("above")).alias("taken"))
    films = scores.groupBy("movie_id").agg(F.sum("n").alias("reviews"), F.sum("total").cast("double").alias("total"),
                                           above.alias("above"))
    taken = ties.groupBy("key").agg(F.sum("taken").alias("taken"))
    unknowns = films.join(taken.withColumnRenamed("key", "movie_id"), "movie_id").select(
        F.col("movie_id").alias("key"), (F.col("reviews") + OFFSET_PENALTY).alias("diagonal"),
        (F.col("above") - F.col("taken")).alias("right"))
    offsets = solve_shared(ties.drop("taken"), unknowns)
    return films.join(offsets.withColumnRenamed("key", "movie_id"), "movie_id").select(
        "movie_id", "reviews", (F.col("total") / F.col("reviews")).alias("avg_user_rating"),
        (F.col("x") + F.lit(mean)).alias("adjusted_score"))


def taste_vectors(movies: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vectors of reviewers and of films whose products predict scores, and the scores they learn from.

    (reviewer, user_name, vector), (film, movie_id, vector) and (reviewer, film,
    score), with the reviewer's mean score of each film. Both are numbered from 0,
    by name and by id. The reviewers' vectors are solved last, so that they fit the films' vectors.
    """
    shared_dir(movies.sparkSession)
    scores = scored_reviews(movies, reviews).select(
        "movie_id", "user_name", (F.col("total") / F.col("n")).cast("float").alias("score")).checkpoint()
    reviewers = with_positions(scores.select("user_name").distinct(), [F.asc("user_name")], "reviewer", 0)
    films = with_positions(scores.select("movie_id").distinct(), [F.asc("movie_id")], "film", 0)
    numbered = (scores.join(reviewers, "user_name").join(films, "movie_id")
                .select(F.col("reviewer").cast("int"), F.col("film").cast("int"), "score").checkpoint())
    if numbered.isEmpty():
        none = F.array().cast("array<float>").alias("vector")
        return reviewers.select("reviewer", "user_name", none), films.select("film", "movie_id", none), numbered
    model = ALS(rank=FACTORS, regParam=FACTOR_PENALTY, maxIter=ROUNDS, seed=SEED, userCol="reviewer",
                itemCol="film", ratingCol="score").fit(numbered)
    return (model.userFactors.select(F.col("id").cast("long").alias("reviewer"), F.col("features").alias("vector"))
            .join(reviewers, "reviewer").select("reviewer", "user_name", "vector"),
            model.itemFactors.select(F.col("id").cast("long").alias("film"), F.col("features").alias("vector"))
            .join(films, "film").select("film", "movie_id", "vector"), numbered)


def _best_of_block(count: int):
    """The best unseen films of one block for each reviewer of another block."""
    def run(table: pa.Table) -> pa.Table:
        def of(kind: int) -> pa.Table:
            return table.filter(pa.array(table["kind"].to_numpy() == kind)).sort_by([("reviewer", "ascending"),
                                                                                      ("film", "ascending")])
        reviewers, films, seen = map(of, range(3))
        who, what = reviewers["reviewer"].to_numpy(), films["film"].to_numpy()
        mine, theirs = (t["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(t), -1)
                        for t in (reviewers, films))
        at = np.searchsorted(who, seen["reviewer"].to_numpy()), np.searchsorted(what, seen["film"].to_numpy())
        found, rows = [], max(1, PAIRS // max(1, len(what)))
        for low in range(0, len(who) if len(what) else 0, rows):
            some = mine[low: low + rows]
            product = some @ theirs.T
            here = slice(*np.searchsorted(at[0], [low, low + rows]))
            product[at[0][here] - low, at[1][here]] = -np.inf
            kept = min(count, len(what))
            least = np.partition(product, len(what) - kept, axis=1)[:, [len(what) - kept]]
            a, b = np.nonzero((product >= least - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0))) & np.isfinite(product))
            exact = (some[a] * theirs[b]).sum(1)  # row by row, so that equal vectors tie
            order = np.lexsort((b, -exact, a))
            a, b, exact = a[order], b[order], exact[order]
            top = np.arange(len(a)) - np.searchsorted(a, a) < count
            found.append((who[low + a[top]], what[b[top]], exact[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("reviewer", "film", "predicted_score"), map(pa.array, columns), strict=True)))
    return run


def recommended_films(reviewers: DataFrame, films: DataFrame, seen: DataFrame, count: int = 10) -> DataFrame:
    """(user_name, position, movie_id, predicted_score): the best films that each reviewer hasn't scored.

    The arguments are those that ``taste_vectors`` returns. Films come by falling product of
    the vectors, then by id. Every reviewer is compared with every film, in blocks of bounded size.
    There are as many tasks as pairs of blocks, so a task's memory doesn't grow with their number.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    most = reviewers.agg(F.max("reviewer")).first()[0], films.agg(F.max("film")).first()[0]
    if None in most:
        return reviewers.limit(0).select("user_name", F.lit(0).cast("long").alias("position"),
                                         F.lit(0).cast("long").alias("movie_id"), F.lit(0.0).alias("predicted_score"))
    sizes = min(REVIEWER_BLOCK, most[0] // LEAST_CROWDS + 1), FILM_BLOCK
    last = [m // n for m, n in zip(most, sizes, strict=True)]
    crowd, shelf = (F.expr(f"cast({c} div {n} as int)") for c, n in zip(("reviewer", "film"), sizes, strict=True))
    crowds, shelves = (F.explode(F.sequence(F.lit(0), F.lit(n))) for n in last)
    none, vector = F.lit(0).cast("long"), F.lit(None).cast("array<float>").alias("vector")
    blocks = (reviewers.select(F.lit(0).alias("kind"), crowd.alias("crowd"), shelves.alias("shelf"), "reviewer",
                               none.alias("film"), "vector")
              .union(films.select(F.lit(1), crowds, shelf, none, "film", "vector"))
              .union(seen.select(F.lit(2), crowd, shelf, F.col("reviewer").cast("long"), F.col("film").cast("long"), vector)))
    tasks = (last[0] + 1) * (last[1] + 1)
    best = blocks.repartition(tasks, "crowd", "shelf").groupBy("crowd", "shelf").applyInArrow(
        _best_of_block(count), "reviewer long, film long, predicted_score double")
    order = Window.partitionBy("reviewer").orderBy(F.desc("predicted_score"), "film")
    return (best.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= count)
            .join(films.select("film", "movie_id"), "film").join(reviewers.select("reviewer", "user_name"), "reviewer")
            .select("user_name", "position", "movie_id", "predicted_score"))
