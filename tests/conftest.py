"""Shared fixtures: one local Spark session and the test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from reelstats.config import RECOMMENDED_CONF

TABLES = ["movies", "movie_genres", "movie_actors", "movie_reviews", "export_lines",
          "upload_files"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelstats-test-")
    builder = (SparkSession.builder.master("local[*]").appName("reelstats-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def table_dir(data_dir: str, scale: str) -> str:
    return os.path.join(data_dir, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if getattr(v, "tzinfo", None) is not None:
        return _norm(v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf) -> list[tuple]:
    """Order-insensitive, NULL/NaN-normalised rows of a pandas frame."""
    clean = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_norm(x) for x in r) for r in clean.values.tolist()), key=repr)


def assert_same_rows(spark_df, duck_df):
    a, b = rows_of(spark_df.toPandas()), rows_of(duck_df)
    assert len(a) == len(b)
    assert a == b
