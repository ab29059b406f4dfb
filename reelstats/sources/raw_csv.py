"""CSV files on storage: raw uploads and headerless typed snapshots.

``read_raw_csv`` reads a folder of raw upload files of one target with
Spark's CSV reader: one header row per file, double quotes with doubled
quotes inside, fields that may hold commas and newlines, ``\\N`` as NULL.
Rows are numbered 1..n over files in name order, then in file order, and
typed like the uploads held in a table (see ``sources.uploads``). Spark's
reader treats a quoted ``"\\N"`` as NULL too; use the table loader when that
distinction matters.

``scan_typed_csv`` reads a headerless CSV folder bound by position to a
declared schema, leniently: a field that does not parse is NULL, missing
trailing fields are NULL and extra ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.ids import with_positions
from reelstats.sources.uploads import UPLOAD_COLUMNS, UPLOAD_ID, typed_value


def read_raw_csv(spark: SparkSession, path: str, target: str, multi_line: bool = True,
                 null_value: str = "\\N") -> DataFrame:
    """Rows of the raw ``target`` CSV files under ``path``, typed and numbered.

    With ``multi_line`` (needed when quoted fields hold line breaks) each file
    is read whole by one task; turn it off for large files without them so
    Spark can split them.
    """
    cols = UPLOAD_COLUMNS[target]
    schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in cols])
    raw = (spark.read.schema(schema)
           .options(header=True, quote='"', escape='"', multiLine=multi_line,
                    nullValue=null_value, emptyValue="", mode="PERMISSIVE")
           .csv(path)
           .withColumn("_file", F.col("_metadata.file_name"))
           .withColumn("_seq", F.monotonically_increasing_id()))
    numbered = with_positions(raw, [F.asc("_file"), F.asc("_seq")], name=UPLOAD_ID[target])
    return numbered.select(UPLOAD_ID[target],
                           *[typed_value(F.col(name), kind).alias(name) for name, kind in cols])


def scan_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headerless CSV folder bound by position to ``schema``, leniently."""
    return (spark.read.schema(schema)
            .options(header=False, mode="PERMISSIVE", quote='"', escape='"')
            .csv(path))
