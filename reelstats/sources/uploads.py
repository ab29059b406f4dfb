"""Uploaded CSV files: checks and loading into the catalogue tables.

Uploads arrive as rows of (file_id, target, file_name, body), one row per
uploaded file. A file uploaded again under a new id is read once, from its
smallest id. Bodies are CSV with one header row: double-quoted fields may
hold commas, newlines and doubled quotes; an unquoted ``\\N`` is NULL; lines
end in LF or CRLF.

Spark's CSV reader cannot tell a quoted ``"\\N"`` (text) from an unquoted
``\\N`` (NULL), nor report how many fields a record had, so records are cut
by a small tokenizer run in Arrow batches (``mapInPandas``). Each task
handles whole files; everything after the cut (typing, numbering, checks,
orphan detection) is DataFrame work.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import (parse_decimal_text, parse_integer_text, parse_iso_date,
                                 utrim)
from reelstats.functions.ids import with_total_before

# Columns of each upload target, without the row id, with their kinds.
UPLOAD_COLUMNS = {
    "movies": [
        ("movie_name", "text"), ("year", "int"), ("director", "text"),
        ("screenwriter", "text"), ("country", "text"), ("language", "text"),
        ("release_date", "date"), ("rating", "double"), ("rating_count", "int"),
        ("synopsis", "text"), ("duration", "int"), ("image_url", "text"),
        ("detail_url", "text"), ("video_url", "text"),
    ],
    "movie_actors": [("movie_id", "long"), ("actor", "text")],
    "movie_genres": [("movie_id", "long"), ("genre", "text")],
    "movie_reviews": [("movie_id", "long"), ("user_name", "text"),
                      ("review_content", "text"), ("user_rating", "double")],
}
# Name of the generated id column of each target.
UPLOAD_ID = {"movies": "movie_id", "movie_actors": "id", "movie_genres": "id",
             "movie_reviews": "id"}

# One CSV field and the delimiter after it: a quoted field (doubled quotes
# inside) or an unquoted run, then a comma, a line end or the end of text.
# A CR ends a line only before LF; elsewhere it is part of the field.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|((?:[^,\r\n]|\r(?!\n))*))(,|\r\n|\n|\Z)', re.S)

# Records that a task holds before it hands them on.
CHUNK_RECORDS = 10_000


def csv_records(body: str) -> list[list[str | None]]:
    """All records of a CSV text (see ``iter_csv_records``)."""
    return list(iter_csv_records(body))


def iter_csv_records(body: str) -> Iterator[list[str | None]]:
    """Cut a CSV text into records of fields; unquoted ``\\N`` becomes None.

    Blank lines are not records. A quoted field keeps its commas, line
    breaks and (undoubled) quotes exactly.
    """
    current: list[str | None] = []
    pos, n = 0, len(body)
    while pos <= n:
        m = _FIELD.match(body, pos)
        quoted, plain, delim = m.group(1), m.group(2), m.group(3)
        if quoted is not None:
            current.append(quoted.replace('""', '"'))
        else:
            current.append(None if plain == "\\N" else plain)
        blank = quoted is None and plain == "" and len(current) == 1
        if delim == ",":
            pos = m.end()
            continue
        if not blank:
            yield current
        current = []
        if delim == "":
            break
        pos = m.end()


def _tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for name, target, body in zip(pdf["file_name"], pdf["target"], pdf["body"]):
            records, width = enumerate(iter_csv_records(body)), None
            while chunk := list(islice(records, CHUNK_RECORDS)):
                width = len(chunk[0][1]) if width is None else width
                yield pd.DataFrame({"file_name": name, "target": target, "record_no": [i for i, _ in chunk],
                                    "width": width, "fields": [fields for _, fields in chunk]})


def distinct_uploads(uploads: DataFrame, keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per file name (or per ``keys``): its smallest-id upload and the number of copies.

    Only (name, id) pairs are aggregated; the uploads are then matched
    against the one-row-per-file result, which adaptive execution
    broadcasts, so file bodies are never shuffled.
    """
    keep = (uploads.groupBy(*keys)
            .agg(F.min("file_id").alias("file_id"), F.count(F.lit(1)).alias("copies")))
    return (uploads.join(keep, [*keys, "file_id"])
            .select("file_name", "file_id", "copies", "target", "body"))


def upload_records(uploads: DataFrame) -> DataFrame:
    """(file_name, target, record_no, width, fields) of every distinct upload of each target.

    ``record_no`` 0 is the header row and ``width`` its number of fields.
    """
    # Ship this module's task code by value, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = distinct_uploads(uploads, ("target", "file_name")).select("file_name", "target", "body")
    return files.mapInPandas(
        _tokenize, "file_name string, target string, record_no long, width int, fields array<string>")


def _expected_header() -> Column:
    expected = None
    for target, cols in UPLOAD_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c, _ in cols])
        expected = (F.when(F.col("target") == target, arr) if expected is None
                    else expected.when(F.col("target") == target, arr))
    return expected


def upload_file_checks(uploads: DataFrame, records: DataFrame | None = None,
                       keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Per file name (or per ``keys``): header check, data rows, rows of the wrong width, copies.

    ``records`` is ``upload_records(uploads)`` when the caller already has it.
    """
    records = upload_records(uploads) if records is None else records
    per_file = (records.where(F.col("record_no") > 0).groupBy("file_name", "target")
                .agg(F.count(F.lit(1)).alias("data_rows"),
                     F.count(F.when(F.size("fields") != F.col("width"), 1)).alias("bad_rows")))
    # The header as written: the first line, split on every comma.
    first_line = F.regexp_extract(F.col("body"), r"^([^\r\n]*)", 1)
    files = distinct_uploads(uploads, keys).select(
        "file_name", "target", "copies", F.split(first_line, ",", -1).alias("header"))
    return (files.join(per_file, ["file_name", "target"], "left")
            .select("file_name", "target",
                    F.coalesce(F.col("header") == _expected_header(), F.lit(False))
                    .alias("header_ok"),
                    F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
                    F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
                    F.col("copies").cast("long")))


def typed_value(col: Column, kind: str) -> Column:
    """A text value as ``kind``; text is kept exactly, other kinds are parsed trimmed."""
    if kind == "text":
        return col
    t = utrim(col)
    if kind == "long":
        return parse_integer_text(t, "long")
    if kind == "int":
        return parse_integer_text(t, "int")
    if kind == "double":
        return parse_decimal_text(t)
    if kind == "date":
        return parse_iso_date(t)
    raise ValueError(kind)


def _typed_rows(numbered: DataFrame, target: str) -> DataFrame:
    cols = UPLOAD_COLUMNS[target]
    return numbered.where(F.col("target") == target).select(
        F.col("_row").alias(UPLOAD_ID[target]),
        *[typed_value(F.get(F.col("fields"), i), kind).alias(name)
          for i, (name, kind) in enumerate(cols)])


def load_all(uploads: DataFrame, targets: list[str] | None = None,
             records: DataFrame | None = None) -> dict[str, DataFrame]:
    """Each target's rows, typed and numbered in load order, from one tokenizing pass.

    Files load in file-name order, rows in file order; the running number
    (from 1, per target) is the row id. Fields bind by position; missing ones
    are NULL, extra ones dropped; a value that does not parse as its type is
    NULL. Text is kept exactly.

    Only the files' row counts are sorted and added up: a row's id is its
    number in its file plus the rows of the files before.
    """
    targets = targets or list(UPLOAD_COLUMNS)
    records = upload_records(uploads) if records is None else records
    rows = records.where(
        (F.col("record_no") > 0) & F.col("target").isin(targets))
    sizes = rows.groupBy("target", "file_name").agg(F.count(F.lit(1)).alias("_rows"))
    before = with_total_before(sizes, [F.asc("target"), F.asc("file_name")], "_rows", "_before", ["target"])
    numbered = (rows.join(before.select("target", "file_name", "_before"), ["target", "file_name"])
                .withColumn("_row", F.col("_before") + F.col("record_no")))
    return {t: _typed_rows(numbered, t) for t in targets}


def load_uploads(uploads: DataFrame, target: str, records: DataFrame | None = None) -> DataFrame:
    """The rows of one target's uploaded files (see ``load_all``)."""
    return load_all(uploads, [target], records)[target]


class UploadRejected(ValueError):
    """An uploaded file failed its checks, so its target is not loaded."""


def require_valid_uploads(uploads: DataFrame, targets: list[str] | None = None,
                          records: DataFrame | None = None) -> None:
    """Raise ``UploadRejected`` when any file of the targets fails a check.

    A file fails when its header is not the target's column list or a
    record has a different number of fields than the header.
    """
    targets = targets or list(UPLOAD_COLUMNS)
    checks = upload_file_checks(uploads.where(F.col("target").isin(targets)), records, ("target", "file_name"))
    bad = checks.where(~F.col("header_ok") | (F.col("bad_rows") > 0)).limit(5).collect()
    if bad:
        raise UploadRejected(f"{targets}: {[(r.file_name, r.header_ok, r.bad_rows) for r in bad]}")
