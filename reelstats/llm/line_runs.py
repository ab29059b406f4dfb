"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

A run is a table sorted by the 128-bit hash of a line, with the number of
documents that hold it. Documents come in batches. A batch's lines that are
known to be common already are left out by an anti-join; the others become a
new run on level 0. Four runs of a level are merged into one of the next, and
lines that reach the limit in a merge move to the common ones. What is merged
therefore stays near the size of the distinct rare lines, and each line is
rewritten once per level only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]
FANOUT = 4
BATCHES = 8


def plain_line(line: Column) -> Column:
    """A line as it is compared: without outer white space, and with A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


class LineRuns:
    """Runs of line hashes below one new folder of the shared storage."""

    def __init__(self, spark: SparkSession, least: int) -> None:
        self.spark, self.least, self.root = spark, least, fresh_dir(spark, "line_runs")
        self.levels: list[list[str]] = [[]]
        self.common: list[str] = []
        self.written = 0

    def _write(self, df: DataFrame) -> str:
        self.written += 1
        path = f"{self.root}/run-{self.written}"
        df.repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        return path

    def add(self, keys: DataFrame) -> None:
        """Add a batch: ``keys`` has a row (h1, h2) for each document and distinct line."""
        counts = keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
        if self.common:
            counts = counts.join(self.common_lines(), KEY, "left_anti")
        self.levels[0].append(self._write(counts))
        level = 0
        while len(self.levels[level]) >= FANOUT:
            self._merge(level, level + 1)
            level += 1

    def _merge(self, level: int, into: int) -> None:
        runs, self.levels[level] = self.levels[level], []
        merged = self._write(self.spark.read.parquet(*runs).groupBy(*KEY).agg(F.sum("n").alias("n")))
        both = self.spark.read.parquet(merged)
        self.common.append(self._write(both.where(F.col("n") >= self.least).select(*KEY)))
        if into == len(self.levels):
            self.levels.append([])
        self.levels[into].append(self._write(both.where(F.col("n") < self.least)))

    def finish(self) -> DataFrame:
        """Merge what is left; the common lines."""
        left = [run for level in self.levels for run in level]
        self.levels = [left]
        if left:
            self._merge(0, 1)
        return self.common_lines()

    def common_lines(self) -> DataFrame:
        """(h1, h2) of the lines known to be in at least ``least`` documents."""
        return self.spark.read.parquet(*self.common).distinct()


def drop_common_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """Drop every line found in at least ``least`` documents from all of them.

    Lines end at LF and are compared without outer white space and with A-Z as
    a-z; blank lines stay. ``text`` is replaced by the lines that stay (null
    counts as one empty line) and ``n_lines`` (before) and ``n_dropped`` are
    added, replacing columns of these names. Rows that repeat a doc_id count as
    documents of their own. Other columns are kept.
    """
    spark = documents.sparkSession
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    ident = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"),
             F.xxhash64("text").alias("_hash")]
    path = fresh_dir(spark, "line_keys")
    # Strings are told apart by hashing; structs would be compared pair by pair.
    (documents.select(*ident, F.explode(F.array_distinct(F.transform(lines, plain_line))).alias("line"))
     .where("line <> ''").select(
         "_id", "_hash", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit("line"), "line").alias("h2"),
         F.pmod(F.xxhash64("_id"), F.lit(BATCHES)).alias("batch"))
     .write.partitionBy("batch").parquet(path))
    keys = spark.read.schema("_id string, _hash long, h1 long, h2 long, batch int").parquet(path)
    runs = LineRuns(spark, least)
    for batch in range(BATCHES):
        runs.add(keys.where(F.col("batch") == batch))
    # Within one document 64 bits tell lines apart. Its common lines are dealt into
    # cells, few enough to fill quickly and small enough to search quickly.
    cells = F.ceil(F.sqrt(F.size("common") / 10)).cast("int")
    found = (keys.join(runs.finish(), KEY).groupBy("_id", "_hash")
             .agg(F.collect_set("h1").alias("common")).withColumn("n", cells)
             .select("_id", "_hash", F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.filter(
                 "common", lambda h: F.pmod(h, "n") == i)).alias("_cells")))

    def rare(line: Column) -> Column:
        plain = plain_line(line)
        cell = F.get(F.col("_cells"), F.pmod(F.xxhash64(plain), F.size("_cells")).cast("int"))
        return (plain == "") | ~F.array_contains(cell, F.xxhash64(plain))
    stay = F.when(F.col("_cells").isNull(), lines).otherwise(F.filter(lines, rare))
    kept = [c for c in documents.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    whole = documents.select(F.struct(*kept).alias("_row"), "text", *ident).join(found, ["_id", "_hash"], "left")
    return (whole.select("_row", stay.alias("_stay"), F.size(lines).cast("long").alias("_lines"))
            .select("_row.*", F.array_join("_stay", "\n").alias("text"), F.col("_lines").alias("n_lines"),
                    (F.col("_lines") - F.size("_stay")).alias("n_dropped")))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What dropping common lines leaves of each row of the ``documents`` table below ``root``."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
