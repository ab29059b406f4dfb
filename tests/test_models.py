"""Clustering and regression, checked against brute-force numpy versions."""

import numpy as np
from pyspark.sql import functions as F

from reelstats.operators import prediction
from reelstats.sources import catalogue as cat

from .conftest import table_dir


def _films(spark, pairs):
    rows = [(i + 1, float(r), int(v)) for i, (r, v) in enumerate(pairs)]
    base = spark.createDataFrame(rows, "movie_id long, rating double, rating_count int")
    return base.select("movie_id", F.lit("m").alias("movie_name"), F.lit(2000).alias("year"),
                       F.lit("d").alias("director"), "rating", "rating_count")


def _ridge(x, y, reg=0.3):
    """Closed form: (C + reg/sd(y) * diag(C)) w = c over population moments."""
    xm, ym = x.mean(axis=0), y.mean()
    xc = x - xm
    cov = xc.T @ xc / len(y)
    c = xc.T @ (y - ym) / len(y)
    keep = np.diag(cov) > 1e-12
    w = np.zeros(x.shape[1])
    sub = cov[np.ix_(keep, keep)]
    w[keep] = np.linalg.solve(sub + reg / y.std() * np.diag(np.diag(sub)), c[keep])
    return w, ym - w @ xm


def test_ridge_matches_closed_form(spark, data_dir):
    folder = table_dir(data_dir, "sf0.01")
    model = prediction.RatingModel(cat.movies(spark, folder), cat.movie_genres(spark, folder))
    train = model.train.select("features", "rating").toPandas()
    x = np.array([v.toArray() for v in train["features"]])
    w, b = _ridge(x, train["rating"].to_numpy())
    assert np.allclose(model.regression.coefficients.toArray(), w, atol=1e-6)
    assert abs(model.regression.intercept - b) < 1e-6
    coef = {r.feature: r.coefficient for r in model.coefficients().collect()}
    assert abs(coef["intercept"] - b) < 1e-6 and "director_index" in coef


def test_split_is_seeded_hash_of_id(spark):
    ids = spark.createDataFrame([(i,) for i in [-1, 0, 1, 2, 3, 10**12, 2**62]], "movie_id long")
    got = {r.movie_id: r.split for r in prediction.train_test_split(ids).collect()}
    expect = {i: ("train" if ((i + 42) * 2654435761) % 2**32 < 3435973837 else "test")
              for i in got}
    assert got == expect


def test_saved_models_score_the_same(spark, data_dir, tmp_path):
    folder = table_dir(data_dir, "sf0.01")
    model = prediction.RatingModel(cat.movies(spark, folder), cat.movie_genres(spark, folder))
    paths = prediction.save_models(model, str(tmp_path / "models"))
    again = prediction.reload_and_score(model.joined, *paths)
    first = {r.movie_id: r.predicted_rating for r in model.predictions().collect()}
    assert first == {r.movie_id: r.predicted_rating for r in again.collect()}
