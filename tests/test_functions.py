from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from reelstats.functions import (exact_mean_aggs, is_decimal_text, mean_half_even,
                                 parse_decimal_text, parse_iso_date, rating_bin,
                                 round_ratio_half_even, split_fields, trimmed_or_null, utrim)
from reelstats.functions.ids import with_positions


def test_unicode_trim(spark):
    df = spark.createDataFrame([("\t Ann　",), ("　　",), ("a b",), (None,)], "s string")
    got = [tuple(r) for r in df.select(utrim("s"), trimmed_or_null("s")).collect()]
    assert got == [("Ann", "Ann"), ("", None), ("a b", "a b"), (None, None)]


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,",)], "s string")
    assert df.select(split_fields("s")).first()[0] == ["a", "", "b", ""]


@pytest.mark.parametrize("text,ok", [
    ("7.5", True), ("-1", True), ("+.5", True), ("1e3", True), ("7.", True),
    ("nan", False), ("inf", False), ("8.1.2", False), ("暂无", False), ("", False),
    ("1_0", False), ("７", False),
])
def test_decimal_syntax(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(is_decimal_text("s")).first()[0] is ok


def test_decimal_overflow_is_null(spark):
    df = spark.createDataFrame([("1e999",), ("2.5",)], "s string")
    assert [r[0] for r in df.select(parse_decimal_text("s")).collect()] == [None, 2.5]


def test_iso_dates_only(spark):
    df = spark.createDataFrame([("2001-02-03",), ("2001/02/03",), ("2001-02-30",), ("3 Feb 2001",)],
                               "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert str(got[0]) == "2001-02-03" and got[1:] == [None, None, None]


def _exact_mean(values):
    q = sum(Decimal(repr(v)).quantize(Decimal("0.000001")) for v in values) / len(values)
    return float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


@pytest.mark.parametrize("values", [
    [7.0, 7.0, 7.0, 7.5],          # 7.125 -> 7.12 (tie, even)
    [7.13, 7.14],                  # 7.135 -> 7.14 (tie, even)
    [-1.0, -1.25],                 # -1.125 -> -1.12
    [11.0], [0.0, 0.0], [9.999, 9.998, 9.997],
    [0.1] * 7 + [0.2] * 3,
])
def test_mean_half_even_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    got = df.agg(*exact_mean_aggs("x")).select(mean_half_even("_sum", "_n")).first()[0]
    assert got == _exact_mean(values)


def test_ratio_half_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio_half_even(F.col("a") * 100, F.col("b"))).collect()]
    assert got == [12.5, 33.33, 66.67, None]


def test_rating_bins(spark):
    df = spark.createDataFrame([(4.3,), (4.49,), (4.5,), (10.0,), (0.0,)], "x double")
    assert [r[0] for r in df.select(rating_bin("x")).collect()] == [4.0, 4.0, 4.5, 10.0, 0.0]


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    got = with_positions(df, [F.asc("k")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [r.k for r in got] == sorted(r.k for r in got)
