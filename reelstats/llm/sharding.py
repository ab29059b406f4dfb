"""Sharding by jump consistent hashing.

A document's shard depends on its id and the number of shards alone, without a
table of ring positions. When a shard is appended, a document either stays or
moves into the new one. The hash jumps: from shard b the next shard at which
the id would move is drawn from a random number seeded with the id and b, and
the last one below the number of shards is the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.config import table_path

SHARDS = 8
BIN_ROWS = 50_000
_STEPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a long key; a null key is a key of its own."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def following(b: Column) -> Column:
        # A draw from (0, 1], of 53 random bits.
        draw = (F.shiftrightunsigned(F.xxhash64(key, b), 11) + 1) / F.lit(float(1 << 53))
        return F.floor((b + 1) / draw)

    def walk(start: Column, steps: int) -> Column:
        # At the last shard below the limit a step changes nothing.
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start,
                           lambda b, _: F.when(following(b) < shards, following(b)).otherwise(b))

    found = walk(F.lit(0).cast("long"), min(shards, _STEPS))
    if shards > _STEPS:
        # About ln(shards) jumps are usual; the rare longer walk is finished here.
        found = F.when(following(found) >= shards, found).otherwise(walk(found, shards))
    return found.cast("int")


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` to the documents.

    ``slot`` numbers a shard's rows from 0 without gaps. Rows are numbered in
    bins of the id's hash, to which the rows of the bins before are added, so
    no task sorts a whole shard. Columns of these names are replaced. Rows with
    one doc_id go to one shard; so do rows without.
    """
    key = F.col("doc_id").cast("long")
    bins = max(1, documents.count() // (shards * BIN_ROWS))
    placed = (documents.withColumn("shard", jump_shard(key, shards))
              .withColumn("grown_shard", jump_shard(key, shards + 1))
              .withColumn("_bin", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(bins))))
    before = Window.partitionBy("shard").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_bin").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("shard", "_bin").orderBy("doc_id"))
    return (placed.withColumn("_within", within).join(offsets, ["shard", "_bin"])
            .withColumn("slot", F.col("_before") + F.col("_within") - 1).drop("_bin", "_before", "_within"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every row of the ``documents`` table below ``root``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
