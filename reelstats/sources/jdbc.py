"""Relational serving tables over JDBC: whole-table reads and replacing writes.

The chart server reads each published result whole from a relational
database. These helpers read such a table in parallel slices of a numeric
column, and replace a table's contents by truncating it and bulk-loading
the new rows, keeping its definition and grants. The JDBC driver jar of the
target database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None
                    ) -> DataFrame:
    """Read a whole table; with ``column`` and bounds, in ``num_partitions`` slices."""
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       num_partitions: int | None = None) -> None:
    """Replace the rows of ``table`` (truncate, then load) with ``df``."""
    props = dict(properties or {})
    props.setdefault("truncate", "true")
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.jdbc(url, table, mode="overwrite", properties=props)
