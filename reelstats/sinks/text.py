"""Text outputs: tab-separated result lines, CSV exports, JSON records.

Numbers are rendered from values that are already rounded (means to two
decimals, bins to halves), so fixed-point formatting shows exactly those
digits: 7.5 as '7.50', a bin of 10 as '10.0'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal places used when a result column is rendered as text.
TEXT_DIGITS = {"avg_rating": 2, "rating_bin": 1}


def render(df: DataFrame, column: str) -> Column:
    """One column as text: integers in plain digits, fixed decimals, text as is."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if column in TEXT_DIGITS:
        return F.format_string(f"%.{TEXT_DIGITS[column]}f", c)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return c.cast("string")
    return c.cast("string")


def tsv_lines(df: DataFrame) -> DataFrame:
    """Each row as one tab-separated ``line`` (NULL fields render as empty)."""
    return df.select(F.concat_ws("\t", *[F.coalesce(render(df, c), F.lit(""))
                                         for c in df.columns]).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as headerless text files into a new folder ``path``."""
    lines.select("line").write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headerless tab-separated lines into a new folder; return them."""
    lines = tsv_lines(df)
    write_lines(lines, path)
    return lines


def json_records(df: DataFrame) -> Column:
    """Each row as a JSON object keyed by column name (NULLs kept as null)."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
