"""Mixing sources of documents to target sizes.

Every document gets a random key from a hash of its id. Within a source the
documents are taken in key order until the source's target is used up; a
target above the source's size takes the whole source once or more before.
So the mix is described by one row per source: how often all of it is taken,
and the key at which the last, partial pass ends.

The key ranges are sorted and summed in bins: sizes are added up per bin, the
running sum over the bins finds the one in which the budget ends, and only
that bin's documents are put in order. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path

WORD = "[^\\x20\\x09-\\x0D]+"
MOST = 3
BIN_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(doc_id: Column, seed: int) -> Column:
    """A document's place in the random order: a seeded hash of its id."""
    return F.xxhash64(F.lit(seed), doc_id)


def share_targets(sources: DataFrame, total: int, most: int = MOST) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): ``total`` shared by weight.

    No target exceeds ``most`` times its source's size; what would be above is
    shared again among the others by weight. In order of size per weight, the
    sources at their limit come first, so two running sums give every target.
    ``sources`` has one row per source.
    """
    limit = F.col("source_size") * F.lit(most)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(total) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.greatest(left, F.lit(0)) / weights
    # Once one source is below its limit, so are all that follow, at the same level.
    return (sources.withColumn("_level", F.when(level * F.col("weight") <= limit, level))
            .withColumn("_free", F.first("_level", ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("target", F.coalesce(F.least(F.col("_free") * F.col("weight"), limit), limit)
                        .cast("double")).drop("_free", "_level"))


def cut_points(sized: DataFrame, targets: DataFrame, rows: int) -> DataFrame:
    """Add ``passes``, ``cut_key`` and ``cut_size`` to ``targets`` (source, source_size, target).

    ``sized`` has (source, size, key) of all ``rows`` documents. A source is
    taken ``passes`` times, then once more up to ``cut_key``; a document with
    just that key gives ``cut_size``.
    """
    bits = max(1, (rows // BIN_ROWS).bit_length())
    binned = sized.withColumn("bin", F.shiftright("key", 64 - bits))
    goal = F.round("target").cast("long")
    targets = targets.withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long"))
    rest = targets.select(F.col("source").alias("_source"),
                          (goal - F.col("passes") * F.col("source_size")).alias("_rest"))

    def crossing(df: DataFrame, column: str) -> DataFrame:
        """The row of each source in whose range ``_rest`` ends; ``_rest`` then counts from there."""
        upto = F.sum("size").over(Window.partitionBy("source").orderBy(column)
                                  .rowsBetween(Window.unboundedPreceding, 0))
        return (df.withColumn("_upto", upto)
                .where("_upto > _rest and _upto - size <= _rest")
                .withColumn("_rest", F.expr("_rest - _upto + size")).drop("_upto"))

    bins = (binned.groupBy("source", "bin").agg(F.sum("size").alias("size"))
            .join(rest, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    last = crossing(bins, "bin").select(F.col("source").alias("_source"), F.col("bin").alias("_bin"), "_rest")
    keys = (binned.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
            .groupBy("source", "key", "_rest").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    cuts = crossing(keys, "key").select(F.col("source").alias("_source"), F.col("key").alias("cut_key"),
                                        F.floor(F.col("_rest") / F.col("n")).alias("cut_size"))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_sources(documents: DataFrame, seed: int = 7, most: int = MOST) -> DataFrame:
    """One row per source of ``documents``: its size, weight, target and cut.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and
    share the words of all documents. An empty table gives no rows.
    """
    spark = documents.sparkSession
    where = fresh_dir(spark, "mixing")
    (documents.select(F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                      random_key(F.col("doc_id"), seed).alias("key")).write.parquet(f"{where}/sized"))
    sized = spark.read.parquet(f"{where}/sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("weight", (place - 1) % 3 + 1)
    rows, total = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    cut_points(sized, share_targets(weighed, total, most).drop("n"), rows).write.parquet(f"{where}/cuts")
    return spark.read.parquet(f"{where}/cuts")


def with_taken(documents: DataFrame, mix: DataFrame, seed: int = 7) -> DataFrame:
    """Add size, source_size, target and taken (words the mix takes) to each document.

    Columns of these names are replaced. Repeats count: a document taken twice
    gives twice its size. Documents that share a key, as rows with one doc_id
    do, share what the cut leaves.
    """
    names = ["source_size", "target", "passes", "cut_key", "cut_size"]
    cuts = mix.select(F.struct(F.col("source").alias("name"), *names).alias("_mix"))
    key = random_key(F.col("doc_id"), seed)
    extra = (F.when(key < F.col("_mix.cut_key"), F.col("size"))
             .when(key == F.col("_mix.cut_key"), F.least("size", F.col("_mix.cut_size"))).otherwise(0))
    return (documents.withColumn("size", word_count(F.col("text")))
            .join(cuts, F.col("source").cast("string").eqNullSafe(F.col("_mix.name")), "left")
            .withColumn("taken", (F.col("_mix.passes") * F.col("size") + extra).cast("long"))
            .withColumn("source_size", F.col("_mix.source_size"))
            .withColumn("target", F.col("_mix.target")).drop("_mix"))


def mixed_documents(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with.

    Documents stay whole: the one at a source's cut is in the last pass if at
    least half of it is taken. A document without words is kept once.
    """
    taken = with_taken(documents.select(F.struct("*").alias("_row"), "doc_id", "source", "text"),
                       mix_sources(documents, seed), seed)
    times = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int")
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), times))).select("_row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every row of the ``documents`` table below ``root``."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "text")
    return with_taken(documents, mix_sources(documents)).select(
        "doc_id", "size", "source_size", "target", "taken")
