"""Consecutive numbering (1, 2, ..., n) in a total order, without one task.

A global ``row_number()`` window moves every row into a single partition.
Here the rows are range-partitioned and sorted by the order instead; each
row gets its index within its sorted partition, and a small table of
per-partition row counts (one row per partition, or per partition and
group when numbering restarts per group, so its size is bounded by the
partition count, not the data) supplies each partition's offset.

The sorted rows are checkpointed once before counting, so the counts and
the indexes come from the same materialised partitioning even if the range
boundaries would be sampled differently on a second evaluation. The
checkpoint lands in the shared checkpoint folder and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.config import shared_dir


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows in range-sorted partitions, each with its partition and its place."""
    shared_dir(df.sparkSession)
    return (df.orderBy(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def _offsets(ranked: DataFrame, groups: list[str], size: Column) -> DataFrame:
    """Per partition and group: the total ``size`` of the partitions before it.

    The table is bounded by the partition count times the number of groups,
    so it is safe to window and broadcast.
    """
    counts = ranked.groupBy("_pid", *groups).agg(size.alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_pid", *groups, "_first",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   start: int = 1, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (a total order).

    With ``partition_by``, numbering restarts for each value of those
    columns; ``order`` must then begin with them. ``order`` must break all
    ties, or rows with equal sort keys get an arbitrary (though consistent)
    relative numbering.
    """
    groups = list(partition_by or [])
    ranked = _ranked(df, order)
    index = F.col("_mid") - F.col("_first")
    return (ranked.join(F.broadcast(_offsets(ranked, groups, F.count(F.lit(1)))), ["_pid", *groups])
            .withColumn(name, (F.col("_off") + index + F.lit(start)).cast("long"))
            .drop("_pid", "_mid", "_off", "_first"))


def with_total_before(df: DataFrame, order: list[Column], value: str, name: str,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in ``order``.

    ``order`` and ``partition_by`` are as in ``with_positions``.
    """
    groups = list(partition_by or [])
    ranked = _ranked(df, order)
    earlier = (Window.partitionBy("_pid", *groups).orderBy("_mid")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (ranked.withColumn("_in", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
            .join(F.broadcast(_offsets(ranked, groups, F.sum(value))), ["_pid", *groups])
            .withColumn(name, (F.col("_off") + F.col("_in")).cast("long"))
            .drop("_pid", "_mid", "_off", "_first", "_in"))


def small_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``row_number`` in one task, for inputs with a fixed small size bound.

    Use only where the row count is bounded by the problem, not the data
    (21 rating bins, the ten rows of a top-k report, a year range).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
