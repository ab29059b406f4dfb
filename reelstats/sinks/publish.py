"""Publishing outputs so that readers never see a half-written state.

Every output (a result table, a text export, a saved model) is written to
a new, versioned folder ``<root>/<name>/run=<run id>`` and never over an
existing one. Tables are read back and rejected when a key is NULL or
repeated. Only then do they become current: the table ``<root>/current_versions``
gets a row (name, folder) for each output, all rows of one call in one file.
The latest row of a name says where its current version is. A run stopped part
way leaves unreferenced folders behind, so the previous versions stay current
and a restart simply publishes again. "Replacing" an output never deletes anything.

Old versions are kept; removing them is a retention decision for the
operator of the cluster. Runs may overlap: the one that ends last is current.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import subdir

# The table of published versions, beside the outputs' own folders.
VERSIONS = "current_versions"


class KeyViolation(ValueError):
    """A result has a NULL or repeated key and must not be published."""


def default_root(spark: SparkSession) -> str:
    return subdir(spark, "published")


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are NULL or occur more than once, with their row counts."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | any_null))


def check_keys(df: DataFrame, keys: list[str], name: str = "result") -> None:
    """Raise ``KeyViolation`` when ``df`` has a NULL or repeated key."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyViolation(f"{name}: NULL or repeated key in {keys}: {bad}")


def _count_and_check(df: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Row count and number of bad keys (NULL or repeated), in one pass."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                    F.max(any_null.cast("int")).alias("_null"))
    row = per_key.agg(F.sum("_rows").alias("rows"),
                      F.count(F.when((F.col("_rows") > 1) | (F.col("_null") == 1), 1))
                      .alias("bad")).first()
    return int(row["rows"] or 0), int(row["bad"] or 0)


def new_run_id() -> str:
    """A run id that sorts by time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def make_current(spark: SparkSession, root: str, written: dict[str, str]) -> None:
    """Make the folders in ``written`` the current versions of their outputs, together."""
    rows = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(folder).alias("folder"))
                     for name, folder in written.items()])
    spark.range(0, 1, 1, 1).select(F.inline(rows)).write.parquet(f"{root}/{VERSIONS}/run={new_run_id()}")


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of the current version of every output under ``root``."""
    try:
        rows = spark.read.schema("name string, folder string, run string").parquet(f"{root}/{VERSIONS}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    # A call adds a few rows, so one task reads them all without a shuffle.
    return dict(rows.coalesce(1).groupBy("name").agg(F.max_by("folder", "run")).collect())


def write_outputs(writers: dict[str, Callable[[str], object]], root: str,
                  max_parallel: int = 4) -> dict[str, str]:
    """Run each writer on a fresh folder below ``root``; nothing becomes current.

    ``writers`` maps an output name to a function writing that output to the
    folder it is given. Returns the folders written.
    """
    run = new_run_id()
    paths = {name: f"{root}/{name}/run={run}" for name in writers}
    with ThreadPoolExecutor(max_workers=min(len(writers), max_parallel) or 1) as pool:
        list(pool.map(lambda name: writers[name](paths[name]), writers))
    return paths


def publish_outputs(spark: SparkSession, writers: dict[str, Callable[[str], object]],
                    root: str, max_parallel: int = 4) -> dict[str, str]:
    """``write_outputs``, then make all of them current together."""
    paths = write_outputs(writers, root, max_parallel)
    make_current(spark, root, paths)
    return paths


def current_path(spark: SparkSession, name: str, root: str) -> str:
    """The folder of the current version of output ``name`` under ``root``."""
    folders = current_folders(spark, root)
    if name not in folders:
        raise KeyError(f"{name} has not been published under {root}")
    return folders[name]


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame],
                   keys: dict[str, list[str]], root: str | None = None,
                   max_parallel: int = 4) -> dict[str, int]:
    """Write, validate and publish ``tables`` together; return their row counts.

    Nothing becomes current unless every table was written and passed its
    key check.
    """
    root = root or default_root(spark)
    run = new_run_id()

    def write_and_check(name: str) -> tuple[str, str, int]:
        path = f"{root}/{name}/run={run}"
        tables[name].write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
        rows, bad = _count_and_check(back, keys.get(name, []) or back.columns[:1])
        if bad:
            raise KeyViolation(f"{name}: {bad} NULL or repeated keys in {keys.get(name)}")
        return name, path, rows

    # The tables are independent jobs; submitting them together lets the
    # scheduler overlap them. After any failure none becomes current.
    with ThreadPoolExecutor(max_workers=min(len(tables), max_parallel) or 1) as pool:
        done = list(pool.map(write_and_check, tables))
    make_current(spark, root, {name: path for name, path, _ in done})
    return {name: rows for name, _, rows in done}


def publish_table(spark: SparkSession, name: str, df: DataFrame, keys: list[str],
                  root: str | None = None) -> DataFrame:
    """Publish one table, replacing its previous version; return it as read back."""
    root = root or default_root(spark)
    publish_tables(spark, {name: df}, {name: keys}, root)
    return read_published(spark, name, root)


def read_published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The current published version of table ``name``."""
    return spark.read.parquet(current_path(spark, name, root or default_root(spark)))
