"""Adding uploaded films and their cast, tags and reviews to an existing catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, subdir
from reelstats.schemas import CATALOGUE_KEYS
from reelstats.sinks.publish import publish_outputs
from reelstats.sources import catalogue as cat
from reelstats.sources import uploads


def renumbered_uploads(existing: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The loaded rows of each table with their keys in the existing catalogue.

    Adds load_id (the key so far), new_id, new_movie_id and status. New keys follow
    the largest existing one. Uploads number their films 1, 2, ... without a gap, so
    a child row names an uploaded film if its movie_id is in that range; a row that names
    another film is rejected and has no new keys.
    """
    top = {t: df.agg(F.coalesce(F.max(CATALOGUE_KEYS[t]), F.lit(0))).first()[0] for t, df in existing.items()}
    films = loaded["movies"].count()
    out = {}
    for table, df in loaded.items():
        key = CATALOGUE_KEYS[table]
        fits = F.lit(True) if table == "movies" else F.coalesce(F.col("movie_id").between(1, films), F.lit(True))
        out[table] = df.withColumns({
            "load_id": F.col(key), "new_id": F.when(fits, F.col(key) + top[table]),
            "new_movie_id": F.when(fits, F.col("movie_id") + top["movies"]),
            "status": F.when(fits, "added").otherwise("rejected")})
    return out


def append_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Add the uploads to the catalogue; every uploaded row's new keys and status.

    The enlarged tables and the rejected child rows (``rejected_<table>``) become
    current together in the folder ``extended_catalogue``. The tables below ``root`` stay as they are.
    """
    files, folder = cat.upload_files(spark, root), fresh_dir(spark, "appended")
    existing = {t: cat.read_table(spark, root, t) for t in CATALOGUE_KEYS}
    uploads.upload_records(files).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    uploads.require_valid_uploads(files, records=records)
    numbered = renumbered_uploads(existing, uploads.load_all(files, records=records))
    for table, df in numbered.items():
        df.write.parquet(f"{folder}/{table}")
    numbered = {t: spark.read.parquet(f"{folder}/{t}") for t in numbered}

    def enlarged(table: str) -> DataFrame:
        added = numbered[table].where("status = 'added'").withColumns(
            {"movie_id": F.col("new_movie_id"), CATALOGUE_KEYS[table]: F.col("new_id")})
        return existing[table].unionByName(added.select(*[c for c in existing[table].columns if c in added.columns]),
                                           allowMissingColumns=True)

    def rejected(table: str) -> DataFrame:
        return numbered[table].where("status = 'rejected'").drop("load_id", "new_id", "new_movie_id", "status")
    outputs = {t: enlarged(t) for t in numbered} | {f"rejected_{t}": rejected(t) for t in numbered if t != "movies"}
    publish_outputs(spark, {name: df.write.parquet for name, df in outputs.items()}, subdir(spark, "extended_catalogue"))
    return reduce(DataFrame.union, [
        df.select(F.lit(t).alias("table_name"), "load_id", "new_id", F.col("new_movie_id").alias("movie_id"), "status")
        for t, df in numbered.items()])
