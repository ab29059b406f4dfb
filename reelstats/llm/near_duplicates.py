"""Near-duplicate documents: SetSketch registers, banded, compared, then verified.

A document's set is its distinct word shingles. Its sketch holds, for each
register, the smallest of the set's exponential hash values, truncated to a
power of a base just above 1. Registers of two sets agree with a probability
close to the sets' similarity, and the sketch of a union is the registers'
maximum, so sketches merge.

1. Documents with one and the same set become one entry.
2. Registers are grouped into bands. Entries that share a band are tied to the
   smallest of them; what is tied together, directly or not, is a cluster. A
   pair that reaches the threshold is nearly always in one cluster.
3. A task gets a cluster's texts and sketches; a large cluster is cut into tiles
   of bounded size, and each task gets two of them. It estimates similarities
   from the sketches by maximum likelihood, counts the full sets of the pairs
   that may reach the threshold, and skips pairs that are connected already. It
   returns the links that connect, fewer than there are entries.
4. Linked entries form a component, named by its smallest document id.

With 32 bands of four registers a pair at the threshold of 0.75 is missed with
a probability of about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path
from reelstats.llm.words import WordHasher, mix64, shingle_hashes, text_chunks

BANDS = 32
ROWS = 4
REGISTERS = BANDS * ROWS
BASE = 1.001
RATE = 20.0
TOP = 65535
# A pair is verified when its estimate is at most this far below the threshold:
# four standard errors of an estimate from 128 registers.
SLACK = 0.15
# A tile holds about so many entries, or so many characters of text.
TILE_ENTRIES, TILE_BYTES = 4096, 1 << 24
# Ids are looked up in a bitmap of this many bits (16 MB) before their rows are shuffled.
MARKS = 1 << 27


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text's words."""
    return np.unique(shingle_hashes(words, np.array([0, len(words)]), width)[0])


def registers(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """SetSketch registers (one row per set) of consecutive non-empty sets."""
    low = shingles.astype(np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    smallest = np.empty((REGISTERS, len(begins)), np.uint32)
    step = 1 << 15  # keeps the working arrays in the processor's cache
    cuts = np.unique(np.concatenate(
        [[0], np.searchsorted(begins, np.arange(step, len(low), step), "left"), [len(begins)]]))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        end = begins[b] if b < len(begins) else len(low)
        x, y, at = low[begins[a]: end], high[begins[a]: end], begins[a:b] - begins[a]
        x = x.copy()
        v, w = np.empty_like(x), np.empty_like(x)
        for i in range(REGISTERS):
            x += y
            np.right_shift(x, 15, out=v)
            np.bitwise_xor(v, x, out=v)
            np.multiply(v, np.uint32(0x2C1B3C6D), out=v)
            np.right_shift(v, 13, out=w)
            np.bitwise_xor(v, w, out=v)
            np.multiply(v, np.uint32(0x297A2D39), out=v)
            smallest[i, a:b] = np.minimum.reduceat(v, at)
    exponential = -np.log1p(-(smallest.T + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merge_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def likelihood(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: np.ndarray
               ) -> np.ndarray:
    """Log-likelihood of a Jaccard similarity of two sets, given their sketches and sizes.

    How many registers are larger, smaller and equal has a trinomial law that
    depends on the sizes and the similarity. Sketches are the last axis.
    """
    above, below = (a > b).sum(-1), (a < b).sum(-1)
    share = size_a / (size_a + size_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    more, less = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
    equal = np.clip(1 - more - less, 1e-9, 1)
    return above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(equal)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """The most likely similarity of two sets, to a hundredth of the largest possible one."""
    grid = min(size_a, size_b) / max(size_a, size_b) * np.linspace(0, 1, 101)
    return float(grid[np.argmax(likelihood(a, b, size_a, size_b, grid))])


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                words, bounds = hasher(data, offsets)
                shingles, begins = shingle_hashes(words, bounds, width)
                sets = [np.unique(shingles[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True)]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                keys, sketches = [None] * len(sets), [None] * len(sets)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    one = np.add.reduceat(mix64(flat), at)
                    two = np.add.reduceat(mix64(flat ^ np.uint64(0x5851F42D4C957F2D)), at)
                    for i, x, y, r in zip(full, one, two, registers(flat, at), strict=True):
                        keys[i], sketches[i] = x.tobytes() + y.tobytes(), r.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(sizes, pa.int64()),
                     pa.array(np.diff(offsets), pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "n_bytes", "set_key", "sketch"])
    return run


def sketch_documents(documents: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, n_bytes, set_key, sketch) of every document.

    ``set_key`` is a 128-bit digest of the shingle set; it and ``sketch`` are
    null for a document without words.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketch_batches(width), "doc_id long, n_shingles long, n_bytes long, set_key binary, sketch binary")


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(value, entry) rows; entries with a common value are to be tied.

    Of the entries of a batch that share a band, only the smallest bears the
    band's value. Each other one is tied to it by a value that just the two have.
    """
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BANDS)
        values = mix64(mix64(keys) + np.arange(BANDS, dtype=np.uint64)).ravel()
        entries = np.repeat(batch.column(0).to_numpy(), BANDS)
        order = np.lexsort((entries, values))
        values, entries = values[order], entries[order]
        first = np.append(True, values[1:] != values[:-1])[:len(values)]
        least = entries[first][np.cumsum(first) - 1]
        ties = np.unique(np.stack([entries, least], 1)[entries != least], axis=0)
        pair = mix64(mix64(ties[:, 0].astype(np.uint64)) + ties[:, 1].astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([values[first], pair, pair]).view(np.int64)),
             pa.array(np.concatenate([entries[first], ties[:, 0], ties[:, 1]]))], ["value", "entry"])


def _link_cluster(width: int, percent: int):
    """Links that connect the entries of one cluster, or of two of its tiles."""
    least = percent / 100 - SLACK

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("entry")
        entries, sizes = table["entry"].to_numpy(), table["size"].to_numpy()
        tiles = table["tile"].to_numpy()
        crossing = tiles.min() != tiles.max()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        texts, hasher, sets = table["text"], WordHasher(), {}

        def set_of(i: int) -> np.ndarray:
            if i not in sets:
                data = np.frombuffer(texts[i].as_buffer(), np.uint8)
                sets[i] = shingle_set(hasher(data, np.array([0, len(data)]))[0], width)
            return sets[i]
        group, links = np.arange(len(entries)), []
        for i in range(1, len(entries)):
            # Sets of too different sizes can't reach the threshold.
            near = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(sizes[:i], sizes[i])
                                                             >= percent * np.maximum(sizes[:i], sizes[i])))
            if crossing:
                near = near[tiles[near] != tiles[i]]
            equal = (sketches[near] == sketches[i]).mean(1)
            near, equal = near[equal >= least - 0.1], equal[equal >= least - 0.1]
            # The likelihood has one peak, which is above a value if it still rises there.
            here, above = (likelihood(sketches[i], sketches[near], sizes[i], sizes[near], np.float64(x))
                           for x in (least, least + 0.001))
            near = near[above >= here][np.argsort(-equal[above >= here], kind="stable")]
            for j in near.tolist():
                if group[j] == group[i]:
                    continue
                one, other = set_of(i), set_of(j)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * shared >= percent * (len(one) + len(other) - shared):
                    group[group == group[j]] = group[i]
                    links.append((entries[i], entries[j]))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node of the links (a, b); root is the smallest node reachable.

    Each pass points every node's neighbours at the smallest node next to it
    (first the larger neighbours, then the smaller ones), which halves the
    depth of what remains; it ends when a pass changes no link.
    """
    spark = links.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        near = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(near, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.*").where("a <> b").distinct())
        links = saved(small)
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _clusters(entries: DataFrame) -> DataFrame:
    """(entry, root) of the entries that share bands, directly or through others."""
    rows = entries.select("entry", "sketch").mapInArrow(_band_batches, "value long, entry long")
    tied = connected(rows.withColumn("a", F.min("entry").over(Window.partitionBy("value")))
                     .where("a <> entry").select("a", F.col("entry").alias("b")))
    return tied.select(F.col("node").alias("entry"), "root").union(tied.select("root", "root").distinct())


def _marked(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows whose ``entry`` is in ``entries``, and perhaps a few others.

    A bitmap of hashed ids goes to every task, so that other rows needn't be
    shuffled to a join. It has a fixed size: the more ids, the more others pass.
    """
    def place(of: DataFrame) -> DataFrame:
        return of.withColumn("_at", F.pmod(F.xxhash64("entry"), F.lit(MARKS))).withColumn(
            "_bucket", F.bitmap_bucket_number("_at")).withColumn("_at", F.bitmap_bit_position("_at"))
    marks = (place(entries.select("entry")).repartition("_bucket").groupBy(F.col("_bucket").alias("_of"))
             .agg(F.bitmap_construct_agg("_at").alias("_bits")))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_at div 8 as int) + 1, 1)), 16, 10) as int)")
    return place(rows).join(F.broadcast(marks), (F.col("_bucket") == F.col("_of")) & (
        F.getbit(byte, F.expr("cast(_at % 8 as int)")) == 1), "left_semi").drop("_at", "_bucket")


def _tiled(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Deal (root, entry, text, ...) into tasks (root, x, y), each with the tiles x and y of one cluster."""
    load = F.greatest(F.lit(1 / TILE_ENTRIES), F.col("n_bytes") / F.lit(TILE_BYTES))
    tiles = members.groupBy("root").agg(F.ceil(F.sum(load)).cast("int").alias("_tiles"))
    return (texts.join(members.join(tiles, "root"), "entry")
            .withColumn("tile", F.pmod(F.xxhash64("entry"), "_tiles").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
            .withColumn("x", F.least("tile", "_other")).withColumn("y", F.greatest("tile", "_other"))
            .drop("_tiles", "_other", "n_bytes"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both. ``component_id`` is the smallest id reachable over links
    and ``kept`` marks the document that bears it. A null, empty or blank text
    has no shingles and stands alone; a text shorter than ``width`` words is
    one shingle. Rows with one doc_id count as one document with the links of
    each; a row without doc_id joins its copies' component and is kept if they
    have no id either. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    where = fresh_dir(spark, "near_duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{where}/{name}")
        return spark.read.parquet(f"{where}/{name}")

    sketches = saved(sketch_documents(documents, width), "sketches")
    entries = saved(sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("entry"), F.first("sketch").alias("sketch"),
        F.first("n_shingles").alias("size"), F.max("n_bytes").alias("n_bytes")).where("entry is not null"), "entries")
    clusters = _clusters(entries)
    members = saved(_marked(entries.drop("set_key"), clusters).join(clusters, "entry"), "members")
    texts = documents.select(F.col("doc_id").cast("long").alias("entry"), F.col("text").cast("string")).where(
        "text is not null")
    links = _tiled(members, _marked(texts, clusters)).groupBy("root", "x", "y").applyInArrow(
        _link_cluster(width, percent), "a long, b long")
    roots = connected(links)
    named = (entries.select("set_key", "entry").join(roots.withColumnRenamed("node", "entry"), "entry", "left")
             .select("set_key", F.coalesce("root", "entry").alias("component_id")))
    found = sketches.join(named, "set_key", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table below ``root``."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
