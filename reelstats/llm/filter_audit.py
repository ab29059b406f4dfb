"""How text filters overlap: what each one removes, in every order of applying them.

One pass over the bytes of the texts measures each document. A table gives the
class of every byte; whether a byte starts, continues or ends a word follows
from its class and the one before, so the pass has two states. It counts
capitals, symbols and code points, and puts the spans of words into a hash
table, where a word is only taken for a known one after comparing their bytes.

Documents are then counted by the set of filters that they fail. What a filter
removes behind others follows from these counts, so no order is applied to the
documents themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path
from reelstats.llm.words import WordHasher, mix64, text_chunks

SYMBOLS = b"#$%&*|"
# Conditions under which a text fails, by filter.
RULES = {"A": "n_words < 50", "B": "100 * n_distinct < 65 * n_words",
         "C": "100 * n_capitals > 5 * n_points", "D": "n_symbols > 0"}
# The filter that drops all but one of equal texts.
COPIES = "E"
MEASURES = ["n_words", "n_distinct", "n_capitals", "n_points", "n_symbols"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
# Words up to so many bytes are compared in steps of eight bytes for all at once.
SHORT = 64

_CAPITAL, _SYMBOL, _CONTINUED = 1, 2, 3
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[65:91] = _CAPITAL
_CLASSES[list(SYMBOLS)] = _SYMBOL
_CLASSES[128:192] = _CONTINUED


class WordTable:
    """An open hash table of the words of some texts, as spans of their bytes."""

    def __init__(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        self.data, self.first, self.size = data, first, last - first + 1
        padded = np.append(data, np.zeros(8, np.uint8))
        self.eight = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words ``a`` equal the words ``b``, byte by byte."""
        equal = self.size[a] == self.size[b]
        for step in range(0, SHORT, 8):
            some = np.flatnonzero(equal & (self.size[a] > step))
            if not len(some):
                return equal
            differ = self.eight[self.first[a[some]] + step] ^ self.eight[self.first[b[some]] + step]
            beyond = 8 * np.maximum(0, step + 8 - self.size[a[some]])
            equal[some] = differ << beyond.astype(np.uint64) == 0
        for k in np.flatnonzero(equal & (self.size[a] > SHORT)):
            x, y, n = self.first[a[k]], self.first[b[k]], self.size[a[k]]
            equal[k] = np.array_equal(self.data[x: x + n], self.data[y: y + n])
        return equal

    def firsts(self, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Insert all words; true for one word of each that differs within its text."""
        slots = 1 << (4 * len(hashes)).bit_length()
        table = np.full(slots, -1, np.int64)
        slot = (mix64(hashes + text.astype(np.uint64)) % np.uint64(slots)).astype(np.int64)
        first, left = np.zeros(len(hashes), bool), np.arange(len(hashes))
        while len(left):
            at = slot[left]
            free = table[at] < 0
            table[at[free]] = left[free]
            owner = table[at]
            first[left[owner == left]] = True
            known = (hashes[owner] == hashes[left]) & (text[owner] == text[left])
            known[known] = self.same(left[known], owner[known])
            left = left[~known]
            slot[left] = (slot[left] + 1) % slots
        return first


def measure_texts(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> list[np.ndarray]:
    """``MEASURES`` of consecutive texts, text i from byte ``offsets[i]`` to ``offsets[i + 1]``."""
    hashes, bounds = hasher(data, offsets)
    words = np.diff(bounds)
    distinct = np.zeros(len(words), np.int64)
    if len(hashes):
        text = np.repeat(np.arange(len(words)), words)
        distinct = np.bincount(text[WordTable(data, *hasher.spans).firsts(hashes, text)], minlength=len(words))
    classes = _CLASSES[data]
    capitals, symbols, continued = (np.diff(np.searchsorted(np.flatnonzero(classes == c), offsets))
                                    for c in (_CAPITAL, _SYMBOL, _CONTINUED))
    return [words, distinct, capitals, np.diff(offsets) - continued, symbols]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(fold=False)
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch["text"]):
            kept = [batch[c].slice(low, high - low) for c in ("doc_id", "part", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(m, pa.int64()) for m in measure_texts(data, offsets, hasher))],
                ["doc_id", "part", "text_key", *MEASURES])


def measured_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, part, text_key, ...) with the ``MEASURES`` of every document.

    ``part`` is the source ('' if null) and ``text_key`` the text's SHA-256. A null text is empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text")).mapInArrow(
            _measure_batches, "doc_id long, part string, text_key binary, " + ", ".join(f"{m} long" for m in MEASURES))


def _in_every_order(letters: str):
    """Counts of one part by failed filters, turned into a row for each order and step."""
    failed = np.array([[mask >> k & 1 for mask in range(1 << len(letters))] for k in range(len(letters))], bool)
    orders = list(permutations(range(len(letters))))
    alone = failed & (failed.sum(0) == 1)

    def run(table: pa.Table) -> pa.Table:
        n = np.zeros((3, 1 << len(letters)), np.int64)  # of all, good and toxic documents
        for row, count in enumerate(("n", "good", "toxic")):
            np.add.at(n[row], table["failed"].to_numpy(), table[count].to_numpy())
        rows, total = [], dict.fromkeys(range(len(letters)), 0)
        for order in orders:
            stay = np.ones(1 << len(letters), bool)
            for step, k in enumerate(order, 1):
                gone, late = stay & failed[k], ~stay & failed[k]
                stay = stay & ~failed[k]
                removed, good, toxic = n[:, gone].sum(1).tolist()
                total[k] += removed
                rows.append(("".join(letters[i] for i in order), step, int(n[0, stay].sum()), removed,
                             int(n[0, late].sum()), int(n[0, alone[k]].sum()), good, toxic))
        rows = [(*row, total[letters.index(row[0][row[1] - 1])]) for row in rows]
        columns = [pa.array([table["part"][0].as_py()] * len(rows)), *map(pa.array, zip(*rows, strict=True))]
        columns[2] = columns[2].cast(pa.int32())
        return pa.Table.from_arrays(columns, ["part", "filter_order", "step", *COUNTS])
    return run


def filter_interactions(documents: DataFrame, labels: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """What every filter removes in every order, for each part of the documents.

    ``rules`` maps a filter's letter to the condition under which a text fails,
    over the columns of ``measured_documents``; filter E fails texts that a
    smaller doc_id has too, in any part. The result has a row for each part,
    order of the letters and step: the documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing this filter only), those removed here that
    ``labels`` calls good or toxic, and ``shapley``, what the filter removes in
    all orders together.

    A null source is the part ''. Rows without doc_id have no label and come after
    all others. Of rows that repeat doc_id and text, one counts as the first. A
    document with several labels is good or toxic if one of them says so. Other
    columns are ignored; without documents there are no parts.
    """
    spark, rules = documents.sparkSession, rules or RULES
    letters = "".join(rules) + COPIES
    path = fresh_dir(spark, "filter_audit")
    measured_documents(documents).write.parquet(path)
    failed = sum((F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(rules.values())), F.lit(0))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))))
    judged = (spark.read.parquet(path).withColumn("failed", failed)
              .select("doc_id", "part", "text_key", "failed").join(known, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    seen = ["part", "failed", "good", "toxic"]
    first = judged.groupBy("text_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *seen)).alias("of")).select("of.*").select(*seen)
    copy = 1 << len(rules)
    # Every document counts as a copy at first; the first of each text is then moved.
    counted = judged.select(*seen, F.lit(1).alias("n")).withColumn("failed", F.col("failed") + copy).unionByName(
        first.withColumn("n", F.explode(F.array(F.lit(1), F.lit(-1))))
        .withColumn("failed", F.col("failed") + F.when(F.col("n") < 0, copy).otherwise(0)))
    counts = counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")))
    return counts.groupBy("part").applyInArrow(
        _in_every_order(letters), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The filters' interactions over the ``documents`` and ``labels`` tables below ``root``."""
    return filter_interactions(*(spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")))
