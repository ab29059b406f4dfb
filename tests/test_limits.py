"""Behaviour at sizes and values that small tables rarely show."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from reelstats.config import subdir
from reelstats.operators import prediction, reports
from reelstats.plans import refresh
from reelstats.schemas import MOVIES
from reelstats.sinks import publish
from reelstats.sources import uploads

from .test_models import _ridge


def test_regression_with_many_features_matches_the_closed_form(spark):
    width, rng = 4200, np.random.default_rng(4)
    at = np.concatenate([np.arange(width), rng.integers(0, width, 800)])
    y = np.round(rng.uniform(2, 9, len(at)) + (at % 3), 1)
    train = spark.createDataFrame([(Vectors.sparse(width, [int(i)], [1.0]), float(v)) for i, v in zip(at, y)],
                                  ["features", "rating"])
    model = prediction.fit_regression(train)
    x = np.zeros((len(at), width))
    x[np.arange(len(at)), at] = 1
    w, b = _ridge(x, y)
    assert np.abs(x @ model.coefficients.toArray() + model.intercept - (x @ w + b)).max() < 1e-6


def test_doubles_as_plain_text_keep_every_digit(spark):
    values = [1.5e-20, 1.23456789012345e-7, 3e25, -1.25e7, 123456789.125, 0.5, 1e7, -2e-5]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(refresh.plain_double(refresh.F.col("v")))
    got = [r[0] for r in df.collect()]
    assert [float(t) for t in got] == values and not any("E" in t for t in got)
    assert got[2] == "3" + "0" * 25 + ".0" and got[3] == "-12500000.0" and got[6] == "10000000.0"


def test_a_rating_beyond_exact_sums_is_an_error(spark):
    row = (1, "m", 2000, "d", None, None, None, None, 1e22, 10, None, None, None, None, None)
    with pytest.raises(Exception, match="too large"):
        reports.director_stats(spark.createDataFrame([row], MOVIES)).collect()


def test_overlapping_runs_both_become_current(spark, tmp_path):
    root = str(tmp_path)
    inner = lambda path: publish.publish_outputs(spark, {"short": lambda p: None}, root)
    publish.publish_outputs(spark, {"long": inner}, root)
    assert set(publish.current_folders(spark, root)) == {"long", "short"}


def test_a_failed_key_check_leaves_tables_and_models(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    refresh.refresh_all(spark, folder)
    roots = [publish.default_root(spark), subdir(spark, "models")]
    before = [publish.current_folders(spark, r) for r in roots]
    monkeypatch.setattr(publish, "_count_and_check", lambda df, keys: (1, 1))
    with pytest.raises(publish.KeyViolation):
        refresh.refresh_all(spark, folder)
    assert [publish.current_folders(spark, r) for r in roots] == before


def test_targets_may_share_a_file_name(spark):
    rows = [(1, "movie_actors", "part-0.csv", "movie_id,actor\n1,Ann\rLee\n"),
            (2, "movie_genres", "part-0.csv", "movie_id,genre\n1,drama\n"),
            (3, "movie_genres", "part-0.csv", "movie_id,genre\n1,again\n")]
    table = spark.createDataFrame(rows, "file_id long, target string, file_name string, body string")
    assert [r.genre for r in uploads.load_uploads(table, "movie_genres").collect()] == ["drama"]
    assert [r.actor for r in uploads.load_uploads(table, "movie_actors").collect()] == ["Ann\rLee"]
    assert [(r.target, r.copies) for r in uploads.upload_file_checks(table).collect()] == [("movie_actors", 3)]


def test_a_name_that_looks_like_null_survives_the_export(spark, tmp_path):
    df = spark.createDataFrame([("\\N", 3, None), (" x", 1, 2.5)], "director string, movie_count long, avg_rating double")
    df.write.options(**refresh.CSV_OPTIONS).csv(str(tmp_path / "c"))
    assert sorted(map(tuple, refresh.read_csv_result(spark, "director_stats", str(tmp_path / "c")).collect())) == \
        sorted(map(tuple, df.collect()))
