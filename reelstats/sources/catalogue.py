"""Readers for the catalogue tables stored as Parquet.

Each reader selects the declared columns only, so the Parquet scan prunes
everything else; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.config import table_path
from reelstats.schemas import TABLE_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the catalogue table ``name`` from ``<root>/<name>.parquet``."""
    df = spark.read.parquet(table_path(root, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_genres")


def movie_actors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_actors")


def movie_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_reviews")


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def upload_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_files")
