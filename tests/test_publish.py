"""Publishing replaces tables together and refuses bad keys."""

import pytest

from reelstats.sinks import publish
from reelstats.sinks.text import tsv_lines


def test_publish_replaces_and_rejects(spark, tmp_path):
    root = str(tmp_path / "pub")
    a1 = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    b1 = spark.createDataFrame([(1,)], "k long")
    counts = publish.publish_tables(spark, {"a": a1, "b": b1}, {"a": ["k"], "b": ["k"]}, root)
    assert counts == {"a": 2, "b": 1}
    a2 = spark.createDataFrame([(3, "z")], "k long, v string")
    bad = spark.createDataFrame([(1,), (1,)], "k long")
    with pytest.raises(publish.KeyViolation):
        publish.publish_tables(spark, {"a": a2, "b": bad}, {"a": ["k"], "b": ["k"]}, root)
    # Nothing of the failed run became current.
    assert sorted(r.k for r in publish.read_published(spark, "a", root).collect()) == [1, 2]
    publish.publish_tables(spark, {"a": a2}, {"a": ["k"]}, root)
    assert [r.k for r in publish.read_published(spark, "a", root).collect()] == [3]
    assert [r.k for r in publish.read_published(spark, "b", root).collect()] == [1]


def test_null_key_is_a_violation(spark):
    df = spark.createDataFrame([(None, 1), (2, 1)], "k long, v long")
    with pytest.raises(publish.KeyViolation):
        publish.check_keys(df, ["k"])


def test_tsv_formatting(spark):
    df = spark.createDataFrame([(2001, 7.5), (2002, 11.0)], "year int, avg_rating double")
    assert sorted(r.line for r in tsv_lines(df).collect()) == ["2001\t7.50", "2002\t11.00"]
    bins = spark.createDataFrame([(10.0, 3)], "rating_bin double, count long")
    assert tsv_lines(bins).first().line == "10.0\t3"


def test_snapshot_text_forms(spark):
    import datetime as dt

    from reelstats.plans.refresh import snapshot_lines
    from reelstats.schemas import MOVIE_GENRES, MOVIES
    rows = [(1, "A, b", 2001, None, None, None, None, dt.date(2001, 2, 3), 7.0, 10, "x\ny",
             90, None, None, None),
            (2, "B", None, "d", None, None, None, None, float("nan"), None, None, None, None,
             None, None),
            (3, "C", 2000, "d", None, None, None, None, 1e7, 1, None, None, None, None, None),
            (4, "D", 2000, "d", None, None, None, None, 2.5e-5, 1, None, None, None, None, None),
            (5, "E", 2000, "d", None, None, None, None, float("-inf"), 1, None, None, None,
             None, None)]
    got = {r.row_key: r.line for r in snapshot_lines(spark.createDataFrame(rows, MOVIES),
                                                     "movies").collect()}
    assert got[1] == "1,A, b,2001,null,null,null,null,2001-02-03,7.0,10,x\ny,90,null,null,null"
    assert got[2].split(",")[8] == "NaN"
    assert got[3].split(",")[8] == "10000000.0"
    assert got[4].split(",")[8] == "0.000025"
    assert got[5].split(",")[8] == "-Infinity"
    genres = spark.createDataFrame([(7, None, " x")], MOVIE_GENRES)
    assert snapshot_lines(genres, "movie_genres").first().line == "7,null, x"
