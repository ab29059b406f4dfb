"""Scoring texts with a smoothed word n-gram model, kept as a backoff automaton.

States are the contexts seen in training. From state h, word w has an arc if
"h w" was seen; otherwise the failure arc leads, at a weight, to the state of
the context without its first word. With s = ``SHARE``

    p(w | h) = s count(h w) / count(h) + (1 - s) p(w | shorter h)

so an arc carries the whole sum and the failure arc the weight 1 - s, or 1 if h
itself wasn't seen. At the bottom, every seen word gives up ``DISCOUNT`` of its count to the one
class of unseen words. Each context's probabilities add up to 1.

The automaton grows with the corpus, so no task ever holds all of it. The
corpus is cut into blocks; each block asks for the counts of its own distinct
n-grams, which are added up over all blocks in buckets of their hashes, and
gets back the part of the automaton that its texts can reach. The words before a
place alone decide the state there, so the arcs of all places are followed at once,
one context length after the other, and their logarithms are added up for each text.

Requests are most of what is moved. A bucket is named by an n-gram hash's first
bits, so only the next ``KEY_BYTES`` bytes are sent, as differences of sorted
keys. A bucket has about ``BUCKET_KEYS`` of them at any size of the corpus, which
leaves an n-gram a chance of about one in a million to share its count with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path
from reelstats.llm.words import WordHasher, mix64, text_chunks

ORDER = 3
SHARE = 0.2
DISCOUNT = 0.5
BLOCK_BYTES = 1 << 22
BUCKET_KEYS = 1_000_000
KEY_BYTES = 5
BEGIN, END = np.uint64(0x1B873593CC9E2D51), np.uint64(0x52DCE729AB2C3B4D)
BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words binary, codes binary"


def _pack(values: np.ndarray, cuts: np.ndarray, width: int) -> pa.Array:
    """A binary cell of ``width`` bytes a value for each run between ``cuts``.

    A cell has the lowest bytes of all its values first, then the next ones:
    bytes that are nearly always 0 or 1 stand together and compress well.
    """
    sizes = np.diff(cuts)
    at = np.arange(len(values)) + np.repeat(cuts[:-1] * (width - 1), sizes)
    step = np.repeat(sizes, sizes)
    out = np.empty(width * len(values), np.uint8)
    for byte in np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T[:width]:
        out[at] = byte
        at += step
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(out)])


def _unpack(cells: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All values of packed cells in a row, and the cuts between the cells."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, where, body = cells.buffers()
    offsets = np.frombuffer(where, np.int64)[cells.offset: cells.offset + len(cells) + 1]
    data = np.frombuffer(body, np.uint8)[offsets[0]: offsets[-1]]
    cuts = (offsets - offsets[0]) // width
    sizes = np.diff(cuts)
    at = np.arange(cuts[-1]) + np.repeat(cuts[:-1] * (width - 1), sizes)
    step = np.repeat(sizes, sizes)
    out = np.zeros((cuts[-1], 8), np.uint8)
    for byte in range(width):
        out[:, byte] = data[at]
        at += step
    return out.view("<u8").reshape(-1), cuts


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's bucket, and its key there, which keeps the bit that tells single words."""
    one = np.uint64(1)
    inner = (keys << np.uint64(bits)) >> np.uint64(65 - 8 * KEY_BYTES)
    return (keys >> np.uint64(64 - bits)).astype(np.int64), inner << one | keys & one


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts, with their words as places in the block's own vocabulary."""
    hasher, block = WordHasher(), TaskContext.get().partitionId() << 32
    longs = pa.list_(pa.int64())
    schema = pa.schema([("block", pa.int64()), ("doc_ids", longs), ("held_out", pa.list_(pa.bool_())),
                        ("sizes", longs), ("words", pa.binary()), ("codes", pa.binary())])
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch.column("text"), BLOCK_BYTES):
            hashes, bounds = hasher(data, offsets)
            words, codes = np.unique(hashes, return_inverse=True)
            yield pa.RecordBatch.from_pylist([{
                "block": block, "doc_ids": batch.column("doc_id").slice(low, high - low).to_pylist(),
                "held_out": batch.column("held_out").slice(low, high - low).to_pylist(), "sizes": np.diff(bounds),
                "words": words.tobytes(), "codes": _squeeze(codes)}], schema=schema)
            block += 1


def _squeeze(codes: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _expand(data: pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _sequence(cell: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts of a block in a row as BEGIN words END; place of each BEGIN; sizes with END."""
    words = np.frombuffer(cell["words"].as_buffer(), np.uint64)
    sizes = cell["sizes"].values.to_numpy()
    codes = _expand(cell["codes"].as_buffer(), int(sizes.sum()))
    ends = np.cumsum(sizes + 2)
    out = np.zeros(int(ends[-1]), np.uint64)
    inner = np.ones(len(out), bool)
    inner[ends - 1] = inner[ends - sizes - 2] = False
    out[inner] = words[codes]
    out[ends - 1], out[ends - sizes - 2] = END, BEGIN
    return out, ends - sizes - 2, sizes + 1


def _grams(words: np.ndarray, begins: np.ndarray, order: int) -> list[np.ndarray]:
    """Hash of the n-gram that ends at each place, for n = 1, 2, ...; 0 where it would start before BEGIN.

    The last bit tells single words from longer n-grams.
    """
    one, two = np.uint64(1), np.uint64(2)
    place = np.arange(len(words)) - np.repeat(begins, np.diff(np.append(begins, len(words))))
    out, rolled = [words | one], words
    for n in range(2, order + 1):
        rolled = np.concatenate([np.zeros(1, np.uint64), mix64(rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])])
        out.append(np.where(place >= n - 1, np.maximum(rolled & ~one, two), np.uint64(0)))
    return out


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(name)[row] for name in batch.schema.names}


def _ask(order: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            words, begins, sizes = _sequence(cell)
            train = np.repeat(~np.array(cell["held_out"].as_py(), bool), sizes + 1)
            grams = _grams(words, begins, order)
            keys = np.unique(np.concatenate(grams))
            counts = np.zeros(len(keys), np.uint32)
            for gram in grams:  # one length at a time, which needs less memory; 0 is in several
                some, n = np.unique(gram[train], return_counts=True)
                counts[np.searchsorted(keys, some)] += n.astype(np.uint32)
            bucket, inner = _places(keys, bits)
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            inner[1:] -= inner[:-1].copy()
            inner[first] = _places(keys[first], bits)[1]
            cuts = np.append(first, len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[first], pa.int32()), pa.array(np.full(len(first), cell["block"].as_py())),
                 _pack(inner, cuts, KEY_BYTES), _pack(counts, cuts, 4)], ["bucket", "block", "keys", "counts"])
    return run


def _answer(bits: int, width: int):
    """Total counts of a bucket's n-grams in ``width`` bytes each, for each block in the order in which it asked."""
    begin_bucket, begin = (int(x[0]) for x in _places(np.array([BEGIN | np.uint64(1)]), bits))

    def run(table: pa.Table) -> pa.Table:
        steps, cuts = _unpack(table["keys"], KEY_BYTES)
        asked = np.cumsum(steps)
        asked -= np.repeat(asked[cuts[:-1]] - steps[cuts[:-1]], np.diff(cuts))
        asked &= np.uint64((1 << 8 * KEY_BYTES) - 1)
        keys, code = np.unique(asked, return_inverse=True)
        total = np.bincount(code, _unpack(table["counts"], 4)[0], len(keys)).astype(np.int64)
        single = keys & np.uint64(1) == 1
        if table["bucket"][0].as_py() == begin_bucket:
            single &= keys != begin
        known, tokens = np.zeros((2, len(table)), np.int64)
        known[0], tokens[0] = (total[single] > 0).sum(), total[single].sum()
        return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": _pack(total[code], cuts, width),
                         "known": known, "tokens": tokens})
    return run


def log_probabilities(counts: list[np.ndarray], contexts: list[np.ndarray], tokens: int, known: int) -> np.ndarray:
    """log10 p of each token, from its n-grams' counts and its contexts' counts for n = 1, 2, ...

    A count of -1 marks an n-gram that would begin before the text.
    """
    unseen = (known * DISCOUNT + 1) / (tokens + 1)
    p = np.where(counts[0] > 0, (counts[0] - DISCOUNT) / (tokens + 1), unseen)
    for arc, state in zip(counts[1:], contexts[1:], strict=True):
        p = np.where((arc >= 0) & (state > 0), SHARE * arc / np.maximum(state, 1) + (1 - SHARE) * p, p)
    return np.log10(p)


def _traverse(order: int, width: int, tokens: int, known: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            words, begins, sizes = _sequence(cell)
            inner = np.ones(len(words), bool)
            inner[begins] = False
            grams = _grams(words, begins, order)
            keys = np.unique(np.concatenate(grams))
            totals = _unpack(cell["answers"].values.field("totals"), width)[0].view(np.int64)
            arcs, states = [], [np.zeros(inner.sum(), np.int64)]
            while grams:  # one length at a time, which needs less memory
                gram = grams.pop(0)
                counts = np.where(gram > 0, totals[np.searchsorted(keys, gram)], -1)
                arcs.append(counts[inner])
                if grams:  # a state's count is that of the shorter n-gram one place before
                    states.append(np.roll(counts, 1)[inner])
            del keys, totals, gram, counts
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            ours = log_probabilities(arcs, states, tokens, known)
            plain = np.log10((arcs[0] + 0.5) / (tokens + 0.5 * (known + 1)))
            yield pa.RecordBatch.from_arrays(
                [cell["doc_ids"].values, cell["held_out"].values, pa.array(sizes),
                 pa.array(np.add.reduceat((arcs[0] > 0).astype(np.int64), first)),
                 pa.array(np.full(len(sizes), tokens)), pa.array(np.add.reduceat(plain, first)),
                 pa.array(np.add.reduceat(ours, first))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_documents(documents: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model is learnt from the documents for which ``held_out`` is not true.
    A text's tokens are its words, A-Z as a-z, and one end; a null text has the
    end only. ``n_known`` counts tokens seen in training and ``train_tokens``
    all training tokens. ``base_score`` is the log10 probability under single
    words with half a count added to each, ``score`` that of the model. Rows
    that repeat a doc_id are documents of their own.
    """
    spark = documents.sparkSession
    where = fresh_dir(spark, "language_model")
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                      F.coalesce(held_out, F.lit(False)).alias("held_out"))
     .mapInArrow(_blocks, BLOCKS).write.option("compression", "zstd").parquet(f"{where}/blocks"))
    blocks = spark.read.parquet(f"{where}/blocks")
    size = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b + 2))).first()[0] or 0
    width = (size.bit_length() + 7) // 8 or 1  # no n-gram is found more often than there are words and ends
    bits = max(1, (order * size // BUCKET_KEYS).bit_length())
    (blocks.mapInArrow(_ask(order, bits), "bucket int, block long, keys binary, counts binary")
     .groupBy("bucket").applyInArrow(_answer(bits, width), "block long, bucket int, totals binary, known long, tokens long")
     .write.option("compression", "zstd").parquet(f"{where}/answers"))
    answers = spark.read.parquet(f"{where}/answers")
    known, tokens = answers.select(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    sorted_answers = answers.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "totals"))).alias("answers"))
    return blocks.join(sorted_answers, "block").mapInArrow(
        _traverse(order, width, tokens, known), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table below ``root``, a fifth of which is held out by a hash of its id."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return score_documents(spark.read.parquet(table_path(root, "documents")), held_out)
