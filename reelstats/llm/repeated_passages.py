"""Removing passages that an earlier document has too, by a relative Lempel-Ziv parse.

A document is read as a sequence of factors, each copied from an earlier one.
The index that it is parsed against holds pieces instead of positions. Texts
are cut where their own words say so, at the smallest hash of the short runs
in a window, and therefore at the same places in every copy of a passage. The
pieces are indexed by hash in the blocks (partitions) of one table, and a document
meets just the blocks that can hold its pieces.

1. A piece that an earlier document has as well is part of a factor.
2. At a factor's ends, pieces share a cut with an earlier piece but are not equal
   to it. Only there the windows are looked up one by one.
3. Words that a repeated window covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.config import fresh_dir, table_path
from reelstats.llm.marks import divided
from reelstats.llm.words import WordHasher, mix64, text_chunks

WINDOW = 50
# Words of the runs whose hashes decide where a text is cut; at most WINDOW.
RUN = 16
LAST = (1 << 63) - 1
ROW = ["doc", "row"]


class WordRuns:
    """Hashes of any runs of words in consecutive texts."""

    def __init__(self, words: np.ndarray, hasher: WordHasher) -> None:
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * hasher.powers[:len(words)])])
        self.inverse = hasher.inverse

    def __call__(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix64((self.total[first + size] - self.total[first]) * self.inverse[first] + np.asarray(size, np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_pieces(words: np.ndarray, bounds: np.ndarray, hasher: WordHasher, window: int) -> list[np.ndarray]:
    """Pieces of consecutive texts: text, first word, windows, hash of the cut, hash of the piece.

    A piece is a run of windows with one and the same smallest run hash; its
    last window ends ``window`` - 1 words after the last one's first word.
    """
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    if not counts.any():
        return [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    runs, run = WordRuns(words, hasher), min(RUN, window)
    smallest = sliding_minimum(runs(np.arange(len(words) - run + 1), run), window - run + 1)[bounds[text] + at]
    first = np.flatnonzero(np.append(True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])))
    windows = np.diff(np.append(first, len(text)))
    whole = runs(bounds[text[first]] + at[first], windows + window - 1)
    return [text[first], at[first], windows, smallest[first], whole]


def _cut_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=False)
        for batch in batches:
            for low, _, data, offsets in text_chunks(batch["text"]):
                text, at, windows, cut, whole = text_pieces(*hasher(data, offsets), hasher, window)
                rows = pa.array(text + low)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(rows), batch["row"].take(rows), pa.array(at, pa.int32()),
                     pa.array(windows, pa.int32()), pa.array(cut.view(np.int64)), pa.array(whole.view(np.int64))],
                    [*ROW, "at", "windows", "cut", "whole"])
    return run


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and size of all spans in a column of lists."""
    spans = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return rows, *(spans.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))


def _window_batches(window: int):
    """128-bit hashes of the windows that ``spans`` (first word, windows) name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=False)
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch["text"]):
                words, bounds = hasher(data, offsets)
                row, first, count = _flat(batch["spans"].slice(low, high - low))
                each = np.repeat(np.arange(len(row)), count)
                at = first[each] + np.arange(len(each)) - (np.cumsum(count) - count)[each]
                place = bounds[row[each]] + at
                keys = [WordRuns(w, hasher)(place, window).view(np.int64) for w in (words, mix64(~words))]
                rows = pa.array(row[each] + low)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(rows), batch["row"].take(rows), pa.array(at, pa.int32()), *map(pa.array, keys)],
                    [*ROW, "at", "w1", "w2"])
    return run


def _strip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words in ``spans`` (first word, words); the others are joined by one space."""
    hasher = WordHasher(fold=False)
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch["text"]):
            _, bounds = hasher(data, offsets)
            begins, ends = hasher.spans if len(data) else (np.zeros(0, np.int64),) * 2
            row, first, size = _flat(batch["spans"].slice(low, high - low))
            cover = np.zeros(len(begins) + 1, np.int64)
            np.add.at(cover, bounds[row] + first, 1)
            np.add.at(cover, bounds[row] + first + size, -1)
            kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
            within = np.searchsorted(kept, bounds)
            inside = np.zeros(len(data) + 1, np.int8)
            inside[begins[kept]] += 1
            inside[ends[kept] + 1] -= 1
            # The byte after a word is a space, unless it is the text's last word.
            text = np.searchsorted(within, np.arange(len(kept)), "right") - 1
            followed = np.arange(len(kept)) + 1 < within[text + 1]
            stay, out = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool), data.copy()
            stay[ends[kept[followed]] + 1], out[ends[kept[followed]] + 1] = True, 32
            where = np.concatenate([[0], np.cumsum(stay)])[offsets]
            texts = pa.Array.from_buffers(pa.large_string(), high - low, [
                None, pa.py_buffer(where.astype(np.int64)), pa.py_buffer(out[stay])]).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["kept"].slice(low, high - low), texts, pa.array(np.diff(bounds)),
                 pa.array(np.diff(bounds) - np.diff(within))], ["kept", "text", "n_words", "n_removed"])


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, row, spans) of the texts (doc, row, text) that repeat a window of an earlier ``doc``.

    ``row`` tells texts of one ``doc`` apart. Spans (at, size) are in words and may overlap.
    """
    spark, folder = texts.sparkSession, fresh_dir(texts.sparkSession, "repeated_passages")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def earliest(rows: DataFrame, key: list[str], *more) -> DataFrame:
        return rows.groupBy(*key).agg(F.min("doc").alias("first"), F.max("doc").alias("last"), *more)

    pieces = saved(texts.mapInArrow(_cut_batches(window), "doc long, row long, at int, windows int, cut long, whole long"),
                   "pieces")
    cuts = saved(earliest(pieces, ["cut"], (F.min("whole") < F.max("whole")).alias("mixed"))
                 .where("first < last").select("cut", "mixed"), "cuts")
    met = saved(divided(pieces, cuts, "cut")[0].join(cuts, "cut"), "met")
    index = saved(earliest(met, ["cut", "whole"]).select("cut", "whole", "first"), "index")
    judged = saved(met.join(index, ["cut", "whole"]).where("doc > first or mixed")
                   .select(*ROW, "at", "windows", (F.col("doc") > F.col("first")).alias("known")), "judged")
    ends = saved(judged.where("not known").groupBy(*ROW).agg(
        F.collect_list(F.struct("at", "windows")).alias("spans")), "ends")
    windows = saved(divided(texts, ends, "row")[0].join(ends, ROW).select("doc", "row", "text", "spans").mapInArrow(
        _window_batches(window), "doc long, row long, at int, w1 long, w2 long"), "windows")
    again = saved(earliest(windows, ["w1", "w2"]).where("first < last").drop("last"), "again")
    size = F.lit(window)
    found = judged.where("known").select(*ROW, "at", (F.col("windows") + size - 1).alias("size")).union(
        windows.join(again, ["w1", "w2"]).where("doc > first").select(*ROW, "at", size.alias("size")))
    return saved(found.groupBy(*ROW).agg(F.collect_list(F.struct("at", "size")).alias("spans")), "spans")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts in a document with a smaller doc_id.

    Words are runs of characters other than space, tab, LF, VT, FF and CR, compared
    as they are; windows are judged on the input. ``text`` becomes the words that
    stay, joined by one space; ``n_words`` (before) and ``n_removed`` are added,
    replacing columns of these names. A null text has no words. Rows without doc_id
    come after all others, and rows that share a doc_id don't count as earlier
    than each other. Other columns are kept.
    """
    others = [c for c in documents.columns if c.lower() not in ("text", "n_words", "n_removed")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.struct(*others).alias("kept"), text.alias("text"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                            F.xxhash64("doc_id", text).alias("row"))
    spans = repeated_spans(rows.select(*ROW, "text"), window)
    touched, clean = divided(rows, spans, "row")
    none = F.array().cast(spans.schema["spans"].dataType)
    both = (touched.join(spans, ROW, "left").withColumn("spans", F.coalesce("spans", none))
            .unionByName(clean.withColumn("spans", none)))
    schema = T.StructType([rows.schema["kept"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return both.select("kept", "text", "spans").mapInArrow(_strip_batches, schema).select(
        "kept.*", "text", "n_words", "n_removed")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages leaves of each row of the ``documents`` table below ``root``."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
