"""The headerless comma-separated text dump, read line by line.

The dump holds one folder per table (``movies/``, ``movie_genres/``,
``movie_reviews/``) of Hadoop-style part files. Its fields are joined by
commas without quoting, so a comma inside a name or a review shifts every
later field; the line-based jobs read it anyway, exactly as it falls. Lines
arrive as rows of (line_id, file, line); everything here is column
expressions on those rows, so the parse runs in whole-stage codegen and
splits across tasks like any scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.ids import with_positions
from reelstats.functions.text import DECIMAL_PATTERN, TRIM_PATTERN
from reelstats.functions import (parse_decimal_text, parse_integer_text, parse_iso_date,
                                 split_fields, utrim)

# Per source folder: header prefixes that mark a header line, and the
# minimum number of fields a line needs to be used.
DUMP_SOURCES = {
    "movies": (["movie_id"], 14),
    "movie_genres": (["id", "movie_id"], 3),
    "movie_reviews": (["id"], 5),
}

# Field layout of the movies dump: the 15 catalogue columns in order.
MOVIE_DUMP_COLUMNS = [
    ("movie_id", "long"), ("movie_name", "text"), ("year", "int"), ("director", "text"),
    ("screenwriter", "text"), ("country", "text"), ("language", "text"),
    ("release_date", "date"), ("rating", "double"), ("rating_count", "int"),
    ("synopsis", "text"), ("duration", "int"), ("image_url", "text"),
    ("detail_url", "text"), ("video_url", "text"),
]


def read_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the dump's part files under ``root`` as (line_id, file, line).

    ``file`` is the path below ``root`` (``movies/part-m-00000``); line ids
    follow file order, then line order within each file. Large files are
    split across tasks: a line's order is its split's start offset and its
    position within the split, so no file is read by one task.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(root)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    relative = F.regexp_extract(F.col("_path"), r"([^/]+/[^/]+)$", 1)
    numbered = with_positions(raw.withColumn("file", relative),
                              [F.asc("file"), F.asc("_block"), F.asc("_seq")], name="line_id")
    return numbered.select("line_id", "file", "line")


def _source_of(file_col: Column) -> Column:
    expr = None
    for name in DUMP_SOURCES:
        cond = file_col.startswith(f"{name}/")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def classify_lines(lines: DataFrame) -> DataFrame:
    """Dump lines with source, fields and verdict ('keep', 'header', 'too_few_fields').

    Lines of other files are dropped. A header is recognised on the raw line;
    the line is then trimmed of Unicode white space and split on every comma.
    """
    src = lines.select("line_id", _source_of(F.col("file")).alias("source"), "line").where(
        F.col("source").isNotNull())
    is_header = reduce(lambda a, b: a | b, [
        (F.col("source") == name) & reduce(lambda x, y: x | y,
                                           [F.col("line").startswith(p) for p in prefixes])
        for name, (prefixes, _) in DUMP_SOURCES.items()])
    min_fields = F.lit(None)
    for name, (_, n) in DUMP_SOURCES.items():
        min_fields = F.when(F.col("source") == name, F.lit(n)).otherwise(min_fields)
    fields = split_fields(utrim("line"))
    verdict = (F.when(is_header, "header")
               .when(F.size(fields) < min_fields, "too_few_fields").otherwise("keep"))
    return src.select("line_id", "source", fields.alias("fields"), verdict.alias("verdict"))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Kept lines as (line_id, source, fields)."""
    return classify_lines(lines).where(F.col("verdict") == "keep").select(
        "line_id", "source", "fields")


def dump_line_rejects(lines: DataFrame) -> DataFrame:
    """Dropped lines as (line_id, source, reason)."""
    return classify_lines(lines).where(F.col("verdict") != "keep").select(
        "line_id", "source", F.col("verdict").alias("reason"))


def dump_fields(lines: DataFrame, source: str) -> DataFrame:
    """Kept field lists of one source folder; the scan skips the files of the others."""
    own = lines.where(F.col("file").startswith(f"{source}/"))
    return parse_export_lines(own).select("line_id", "fields")


def field(i: int) -> Column:
    """Field ``i`` (0-based) of the ``fields`` column, NULL when absent."""
    return F.get(F.col("fields"), i)


def present_text(col: Column) -> Column:
    """Trimmed text, NULL when empty or the literal 'null'."""
    t = utrim(col)
    return F.when((t != "") & (t != "null"), t)


def typed_field(col: Column, kind: str) -> Column:
    """Parse one raw field leniently as ``kind``; NULL when it does not parse."""
    t = utrim(col)
    if kind == "text":
        return F.when((t != "") & (t != "null"), col)
    if kind == "long":
        return parse_integer_text(t, "long")
    if kind == "int":
        return parse_integer_text(t, "int")
    if kind == "double":
        return parse_decimal_text(t)
    if kind == "date":
        return parse_iso_date(t)
    raise ValueError(kind)


def scan_movie_snapshot(lines: DataFrame) -> DataFrame:
    """The movies dump bound by position to the 15 film columns, leniently.

    Header lines (starting 'movie_id') are skipped; every other line is
    split on commas without trimming; missing trailing fields are NULL and
    extra ones dropped; a field that is empty, 'null' or not of its type is
    NULL. Text keeps its spaces.
    """
    rows = (lines.where(F.col("file").startswith("movies/") & ~F.col("line").startswith("movie_id"))
            .select("line_id", split_fields("line").alias("fields")))
    return rows.select("line_id", *[typed_field(field(i), kind).alias(name)
                                    for i, (name, kind) in enumerate(MOVIE_DUMP_COLUMNS)])


DUMP_LINE_REJECTS_SQL = """
SELECT line_id, source,
       CASE WHEN header THEN 'header' ELSE 'too_few_fields' END AS reason
FROM (SELECT line_id, source,
             (source = 'movies' AND starts_with(line, 'movie_id'))
             OR (source = 'movie_genres' AND (starts_with(line, 'id') OR starts_with(line, 'movie_id')))
             OR (source = 'movie_reviews' AND starts_with(line, 'id')) AS header,
             len(string_split(regexp_replace(line, '""" + "{TRIM}" + """', '', 'g'), ',')) AS n
      FROM (SELECT line_id, line,
                   CASE WHEN starts_with(file, 'movies/') THEN 'movies'
                        WHEN starts_with(file, 'movie_genres/') THEN 'movie_genres'
                        WHEN starts_with(file, 'movie_reviews/') THEN 'movie_reviews' END AS source
            FROM export_lines)
      WHERE source IS NOT NULL)
WHERE header OR n < CASE source WHEN 'movies' THEN 14 WHEN 'movie_genres' THEN 3 ELSE 5 END
""".replace("{TRIM}", TRIM_PATTERN)


def _typed_sql(field_expr: str, kind: str) -> str:
    """DuckDB: one raw dump field parsed leniently as ``kind``."""
    t = f"regexp_replace({field_expr}, '{TRIM_PATTERN}', '', 'g')"
    if kind == "text":
        return f"(CASE WHEN {t} NOT IN ('', 'null') THEN {field_expr} END)"
    if kind in ("long", "int"):
        target = "BIGINT" if kind == "long" else "INTEGER"
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {target}) END)"
    if kind == "double":
        return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') "
                f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")
    if kind == "date":
        return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({t} AS DATE) END)")
    raise ValueError(kind)


PARSE_EXPORT_LINES_SQL = """
SELECT line_id, source, string_split(regexp_replace(line, '""" + TRIM_PATTERN + """', '', 'g'), ',')
       AS fields
FROM (SELECT line_id, line,
             CASE WHEN starts_with(file, 'movies/') THEN 'movies'
                  WHEN starts_with(file, 'movie_genres/') THEN 'movie_genres'
                  WHEN starts_with(file, 'movie_reviews/') THEN 'movie_reviews' END AS source
      FROM export_lines)
WHERE source IS NOT NULL
  AND NOT ((source = 'movies' AND starts_with(line, 'movie_id'))
        OR (source = 'movie_genres' AND (starts_with(line, 'id') OR starts_with(line, 'movie_id')))
        OR (source = 'movie_reviews' AND starts_with(line, 'id')))
  AND len(string_split(regexp_replace(line, '""" + TRIM_PATTERN + """', '', 'g'), ','))
      >= CASE source WHEN 'movies' THEN 14 WHEN 'movie_genres' THEN 3 ELSE 5 END
"""

SCAN_MOVIE_SNAPSHOT_SQL = "SELECT line_id, " + ",\n       ".join(
    f"{_typed_sql(f'f[{i + 1}]', kind)} AS {name}"
    for i, (name, kind) in enumerate(MOVIE_DUMP_COLUMNS)) + """
FROM (SELECT line_id, string_split(line, ',') AS f FROM export_lines
      WHERE starts_with(file, 'movies/') AND NOT starts_with(line, 'movie_id'))
"""
