"""Approximate aggregates against exact brute-force counts."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats.operators import approx
from reelstats.sources import catalogue as cat

from .conftest import table_dir


def test_distinct_reviewers_within_bounds(spark, data_dir):
    reviews = cat.movie_reviews(spark, table_dir(data_dir, "sf0.01"))
    exact = {r.movie_id: r.n for r in reviews.where("movie_id IS NOT NULL").groupBy("movie_id")
             .agg(F.countDistinct("user_name").alias("n")).collect()}
    got = {r.movie_id: r.approx_reviewers
           for r in approx.approx_distinct_reviewers_per_movie(reviews).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 20:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.15 * n


def test_quartiles_respect_rank_bounds(spark, data_dir):
    movies = cat.movies(spark, table_dir(data_dir, "sf0.1"))
    got = approx.approx_rating_quantiles_by_year(movies).toPandas()
    pdf = movies.select("year", "rating").toPandas()
    pdf = pdf[pdf.year.notna() & pdf.rating.between(0, 10)]
    for row in got.itertuples():
        values = sorted(pdf[pdf.year == row.year].rating)
        assert row.n == len(values)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            target = math.ceil(p * len(values))
            assert any(abs(r - target) <= 0.01 * len(values) for r in ranks)


@pytest.mark.parametrize("method", ["count", "misra_gries"])
def test_heavy_reviewers_exact_bounds(spark, method):
    # Made-up handles: one user with a third of all rows, a few heavy ones, a long tail.
    names = ["hot"] * 30000 + [f"h{i}" for i in range(5) for _ in range(150)] + \
        [f"t{i}" for i in range(60000)] + ["edge"] * 85
    pdf = pd.DataFrame({"user_name": names})
    reviews = spark.createDataFrame(pdf).repartition(16)
    got = {r.user_name: r.approx_reviews
           for r in approx.approx_top_reviewers(reviews, method=method).collect()}
    n = len(names)
    exact = pd.Series(names).value_counts()
    for user, count in exact.items():
        if count >= 0.001 * n:
            assert user in got and abs(got[user] - count) <= 0.0001 * n
        if count < 0.0009 * n:
            assert user not in got
