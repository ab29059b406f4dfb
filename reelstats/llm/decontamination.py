"""Finding benchmark items in documents, also with edits.

The edit distance of word sequences is turned into a Hamming distance: a
pointer walks over the words, and after each step a random bit of the step and
the word decides whether it moves on (the CGK embedding). Two sequences that
differ by few edits soon walk in step again, so most of their steps show the
same word. Bit sampling then hashes a few of the steps: windows of documents
and items that agree in one of several samples are compared in all steps, and
what is close is verified by exact edit distance.

A window starts at every word of every document. An item is embedded from each
of its words that leaves a full window, so it is found if any part of it walks
in step. Items of less than ``LONG`` words have too few windows for that. They
are cut into one piece more than they may have edits, so that one piece is
always left as it was, and every place that holds a piece is verified: none of
them is missed. The hashes of the items are small and known; only their number is
broadcast-sized, and it is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import table_path
from reelstats.llm.words import WordHasher, mix64, text_chunks

STEPS = 12
WALKS = 3
SAMPLES = ((0, 4, 8), (2, 6, 10), (1, 5, 11), (3, 7, 9))
LONG = 20
MAX_SHARE = 0.25
# Items of one broadcast; a larger benchmark is searched in several passes.
ITEM_WORDS = 2_000_000


def embed(words: np.ndarray, starts: int, steps: int, walk: int) -> np.ndarray:
    """Words seen in each step (rows) of the walks from the first ``starts`` words.

    Behind the last word the walk sees 0 and stays.
    """
    padded = np.concatenate([words, np.zeros(steps, np.uint64)])
    at = np.arange(starts)
    seen = np.empty((steps, starts), np.uint64)
    for step in range(steps):
        np.take(padded, at, out=seen[step])
        factor = mix64(np.array([walk * 1000 + step + 1], np.uint64))[0] | np.uint64(1)
        at += (seen[step] * factor >> np.uint64(63)).astype(np.int64)
    return seen


def sample_hash(seen: np.ndarray, sample: tuple[int, ...]) -> np.ndarray:
    """Hash of the sampled steps."""
    steps = len(seen)
    out = seen[sample[0] % steps] * np.uint64(0x9E3779B97F4A7C15)
    for s in sample[1:]:
        out += seen[s % steps]
        out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def hash_table(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes, their rows, and which leading bits occur at all."""
    order = np.argsort(key, kind="stable")
    may = np.zeros(1 << 20, bool)
    may[(key >> np.uint64(44)).astype(np.int64)] = True
    return key[order], order, may


def look_up(table: tuple[np.ndarray, np.ndarray, np.ndarray], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``own``, row of the table) with equal hashes."""
    key, order, may = table
    at = np.flatnonzero(may[(own >> np.uint64(44)).astype(np.int64)])
    low, high = (np.searchsorted(key, own[at], side) for side in ("left", "right"))
    count = high - low
    row = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]).astype(np.int64), count)
    return np.repeat(at, count), order[row + np.arange(len(row))]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    return sample_hash(np.lib.stride_tricks.sliding_window_view(words, size).T, tuple(range(size)))


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Least edit distance of the item to any run of the words, and where the first such run ends.

    Bit-parallel: one integer holds a column of the distance table.
    """
    size = len(item)
    where: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    for j, w in enumerate(words.tolist(), 1):
        match = where.get(w, 0)
        level = (((match & up) + up) ^ up) | match | down
        more, less = down | (full & ~(level | up)), up & level
        score += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        up, down = (less | ~(level | more)) & full, more & level & full
        if score < best:
            best, end = score, j
    return best, end


class ItemIndex:
    """The sampled embeddings of all items, for windows of documents."""

    def __init__(self, ids: np.ndarray, items: list[np.ndarray], max_share: float) -> None:
        self.ids, self.items, self.max_share = ids, items, max_share
        self.sizes = np.array([len(w) for w in items])
        self.own_words = np.unique(np.concatenate(
            [np.zeros(0, np.uint64), *(w ^ mix64(np.array([i], np.uint64)) for i, w in enumerate(items))]))
        pieces: dict[int, list[tuple[int, int, np.uint64]]] = {}
        for i, w in enumerate(items):
            if 0 < len(w) < LONG:
                parts = int(max_share * len(w)) + 1
                cuts = [len(w) * k // parts for k in range(parts + 1)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    pieces.setdefault(b - a, []).append((i, a, run_hashes(w[a:b], b - a)[0]))
        self.pieces = {}
        for size, rows in pieces.items():
            item, place, key = zip(*rows, strict=True)
            self.pieces[size] = np.array(item), np.array(place), hash_table(np.array(key, np.uint64))
        self.classes = {}
        for steps in sorted({min(len(w), STEPS) for w in items if len(w) >= LONG}):
            owners = [i for i, w in enumerate(items) if len(w) >= LONG]
            starts = np.array([len(items[i]) - steps + 1 for i in owners])
            item = np.repeat(owners, starts)
            place = np.concatenate([np.arange(n) for n in starts])
            tables = []
            for walk in range(WALKS):
                seen = np.concatenate([embed(items[i], n, steps, walk)
                                       for i, n in zip(owners, starts, strict=True)], axis=1)
                for sample in SAMPLES:
                    tables.append((walk, sample, hash_table(sample_hash(seen, sample))))
                tables.append((walk, None, seen))
            self.classes[steps] = item, place, tables

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Sorted distinct rows (item, word at which the item would start)."""
        found = []
        for size, (item, place, table) in self.pieces.items():
            if len(words) >= size:
                window, row = look_up(table, run_hashes(words, size))
                found.append(np.stack([item[row], window - place[row]], 1))
        for steps, (item, place, tables) in self.classes.items():
            seen, walked, hits = None, None, []
            for walk, sample, table in tables:
                if walk != walked:
                    seen, walked, hits = embed(words, len(words), steps, walk), walk, []
                if sample is not None:
                    hits.append(look_up(table, sample_hash(seen, sample)))
                    continue
                window, row = (np.concatenate(x) for x in zip(*hits, strict=True))
                near = (seen[:, window] == table[:, row]).sum(0) >= (1 - self.max_share) * steps
                found.append(np.stack([item[row[near]], window[near] - place[row[near]]], 1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)

    def enough_words(self, words: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray
                     ) -> np.ndarray:
        """Whether words[low:high] hold as many words of the item as a match needs."""
        size = high - low
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) - np.repeat(ends - size - low, size)
        key = words[at] ^ np.repeat(mix64(item.astype(np.uint64)), size)
        place = np.minimum(np.searchsorted(self.own_words, key), len(self.own_words) - 1)
        held = np.concatenate([[0], np.cumsum(self.own_words[place] == key)])
        return held[ends] - held[ends - size] >= self.sizes[item] - (self.max_share * self.sizes[item]).astype(int)

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, distance, word after the match) for each item in each text."""
        rows = self.candidates(words)
        if not len(rows):
            return
        # Neighbouring starts share one stretch of words, in which the best match is sought.
        slack = (self.max_share * self.sizes[rows[:, 0]]).astype(int)
        rows[:, 1] -= rows[:, 1] % (slack + 1)
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])]
        item, start = rows.T
        size = self.sizes[item]
        slack = (self.max_share * size).astype(int)
        # The text that holds the window's middle; what lies outside of it is cut off.
        text = np.searchsorted(bounds, np.clip(start + size // 2, 0, bounds[-1] - 1), "right") - 1
        low = np.maximum(bounds[text], start - slack)
        high = np.minimum(bounds[text + 1], start + size + 3 * slack)
        good = self.enough_words(words, item, low, high)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, a, b, s in zip(*(x[good].tolist() for x in (text, item, low, high, slack)), strict=True):
            if best.get((t, i), (1, 0))[0] == 0:
                continue
            distance, end = best_match(self.items[i], words[a:b])
            if distance <= s and distance < best.get((t, i), (1 << 60, 0))[0]:
                best[t, i] = distance, a + end - int(bounds[t])
        for (t, i), (distance, end) in best.items():
            yield t, i, distance, end


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, hasher = ItemIndex(*index.value), WordHasher()
        for batch in batches:
            rows = []
            for low, _, data, offsets in text_chunks(batch.column(1), 1 << 18):
                words, bounds = hasher(data, offsets)
                if len(words):
                    rows += [(low + t, items.ids[i], d, len(items.items[i]), end)
                             for t, i, d, end in items.matches(words, bounds)]
            at, *values = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(v, pa.int64()) for v in values)],
                ["doc_id", "item_id", "distance", "item_words", "end_word"])
    return run


def find_items(documents: DataFrame, benchmark: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """(doc_id, item_id, distance, item_words, end_word) of every item found in a document.

    An item is found if some run of the document's words can be turned into it
    by inserting, deleting or replacing at most ``max_share`` of the item's
    words; ``distance`` is the least number of edits and ``end_word`` the
    number of document words up to the end of that run. Words end at white
    space and A-Z count as a-z. Items and documents without words match
    nothing. A repeated row counts each time.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = items.select(F.ceil(F.sum(F.length("text")) / (6 * ITEM_WORDS))).first()[0] or 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        hasher, ids, words = WordHasher(), [], []
        for low, high, data, offsets in text_chunks(part.column(1).combine_chunks()):
            hashes, bounds = hasher(data, offsets)
            words += [hashes[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            ids += part.column(0).to_pylist()[low:high]
        index = spark.sparkContext.broadcast((ids, words, max_share))
        rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _search(index), "doc_id long, item_id long, distance long, item_words long, end_word long")
        found = rows if found is None else found.union(rows)
    return found


def document_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` found in the ``documents`` table below ``root``."""
    return find_items(spark.read.parquet(table_path(root, "documents")),
                      spark.read.parquet(table_path(root, "benchmark")))
