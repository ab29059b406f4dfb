"""Nearest neighbours by inner product, over several shifted space-filling curves.

Each curve projects the vectors onto a few random directions, shifts and cuts
the projections into cells, and numbers the cells along a Hilbert curve, on
which neighbouring numbers are neighbouring cells. The numbers are divided into
ranges of equal size. A query is compared with the vectors of its own range and
of the two beside it, on every curve; the best of all curves are ranked by
their exact inner products.

The largest inner products are not those of the nearest vectors if lengths
differ. So vectors of similar length form bands, each with its own curves, and
get one more component that brings them to the same length; within a band the
nearest points then have the largest products. Every query searches all bands.

How many ranges a band may have depends on the data. It is measured with at most
``QUERIES`` of the queries, which are compared with the whole table: the most
ranges with which the curves still find ``RECALL`` of their true neighbours in
the band. Vectors without any structure need wide ranges, and then most of the
band is compared. A band of at most ``GROUP_ROWS`` vectors is compared in full.

The rows of each range are counted first, and a range with many is compared in
parts, so that copies of one vector do not all meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.config import table_path

CURVES = 6
DIRECTIONS = 8
BITS = 3
SAMPLE = 4096
QUERIES = 256
RECALL = 0.95
RANGES = (1024, 512, 256, 128, 64, 48, 32, 24, 16, 12, 8, 6, 4, 3)
GROUP_ROWS = 20_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates (0 to 2 ** bits - 1)."""
    axes = [c.astype(np.int64) for c in cells.T]
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns that larger cells give to smaller ones
        low = bit - 1
        for i, axis in enumerate(axes):
            high = (axis & bit) != 0
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
        bit >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where((axes[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    index = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turn) >> b & 1)
    return index


def lift(vectors: np.ndarray, longest: float | None = None) -> np.ndarray:
    """Points of length 1; the nearer to a query's point, the larger the inner product with it.

    Vectors of a band are divided by its greatest length and filled up by one
    more component. Queries, without ``longest``, have 0 there.
    """
    if longest is None:
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)
        return np.column_stack([vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True)), np.zeros(len(vectors))])
    vectors = vectors / longest
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(1)))])


class Curves:
    """Random projections and shifts, with cell and range limits taken from a sample."""

    def __init__(self, sample: np.ndarray, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        width = sample.shape[1]
        self.directions = [np.linalg.qr(random.normal(size=(width, width)))[0][:, :DIRECTIONS] for _ in range(CURVES)]
        self.shifts = random.random((CURVES, min(DIRECTIONS, width)))
        self.limits = [np.sort(sample @ d, axis=0) for d in self.directions]
        self.order = np.sort(self.keys(sample), axis=1)
        self.ranges = 1

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's position on each curve (rows)."""
        out = []
        for directions, shift, limits in zip(self.directions, self.shifts, self.limits, strict=True):
            projected = vectors @ directions
            place = np.stack([np.searchsorted(a, p) / len(a) for a, p in zip(limits.T, projected.T, strict=True)], 1)
            out.append(hilbert_index(np.floor(place * ((1 << BITS) - 1.001) + shift), BITS))
        return np.stack(out)

    def places(self, keys: np.ndarray, ranges: int) -> np.ndarray:
        """The range of each position on each curve (rows)."""
        cut = self.order[:, np.arange(1, ranges) * self.order.shape[1] // ranges]
        return np.stack([np.searchsorted(c, k, "right") for c, k in zip(cut, keys, strict=True)])

    def choose_ranges(self, queries: np.ndarray, found: np.ndarray) -> None:
        """Take the most ranges with which enough true neighbours are found, from both sides' positions."""
        for ranges in RANGES:
            near = (np.abs(self.places(queries, ranges) - self.places(found, ranges)) <= 1).any(0)
            if near.size and near.mean() >= RECALL:
                self.ranges = ranges
                return


class Band(NamedTuple):
    """Vectors of similar length; without curves all of them are one range."""

    number: int
    longest: float
    curves: Curves | None

    @property
    def shape(self) -> tuple[int, int]:
        """Number of curves and of ranges on each."""
        return (CURVES, self.curves.ranges) if self.curves else (1, 1)

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        if not self.curves:
            return np.zeros((1, len(vectors)), np.int64)
        return self.curves.places(self.curves.keys(lift(vectors, None if query else self.longest)), self.curves.ranges)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, bands and whether they are queries."""
    for batch in batches:
        if batch.num_rows:
            yield (batch.column("vec_id").to_numpy(), np.array(batch.column("embedding").to_pylist(), np.float64),
                   batch.column("band").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False))


def _true_neighbours(bands: list[Band], ids: np.ndarray, queries: np.ndarray, nearest: int):
    """The sampled queries' nearest vectors in a part of the table, as positions on their band's curves."""
    def run(batches):
        best = {band: (np.full((len(ids), nearest), -np.inf), np.zeros((len(ids), nearest, queries.shape[1])))
                for band in range(len(bands))}
        line = np.arange(len(ids))[:, None]
        for own, vectors, of, _ in _read(batches):
            for band, (score, held) in best.items():
                some = np.flatnonzero(of == bands[band].number)
                if len(some):
                    new = queries @ vectors[some].T
                    new[ids[:, None] == own[some]] = -np.inf
                    both = np.concatenate([score, new], 1)
                    top = np.argpartition(-both, nearest - 1, axis=1)[:, :nearest]
                    best[band] = both[line, top], np.where(
                        (top < nearest)[:, :, None], held[line, np.minimum(top, nearest - 1)],
                        vectors[some[np.maximum(top - nearest, 0)]])
        for band, (score, held) in best.items():
            query, at = np.nonzero(score > -np.inf)
            if len(query):
                keys = bands[band].curves.keys(lift(held[query, at], bands[band].longest))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), band)), pa.array(query), pa.array(score[query, at]),
                     pa.array(list(keys.T), pa.list_(pa.int64()))], ["band", "query", "score", "keys"])
    return run


def _cells(bands: list[Band], vectors: np.ndarray, of: np.ndarray, query: np.ndarray
           ) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """(as a query, rows, cells): a cell is a range of a curve; queries are in three of every curve of all bands."""
    first = 0
    for band in bands:
        curves, ranges = band.shape
        for side, rows in ((False, np.flatnonzero(of == band.number)), (True, np.flatnonzero(query))):
            for curve, place in enumerate(band.places(vectors[rows], side) if len(rows) else []):
                for step in (-1, 0, 1) if side else (0,):
                    to = place + step
                    some = (to >= 0) & (to < ranges)
                    yield side, rows[some], first + curve * ranges + to[some]
        first += curves * ranges


def _count(bands: list[Band]):
    """Rows of each cell, as candidates and as queries."""
    def run(batches):
        counts = np.zeros((2, sum(int(np.prod(b.shape)) for b in bands)), np.int64)
        for _, vectors, of, query in _read(batches):
            for side, _, cells in _cells(bands, vectors, of, query):
                counts[int(side)] += np.bincount(cells, minlength=counts.shape[1])
        at = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, counts[:, at])], ["cell", "rows", "queries"])
    return run


def _deal(bands: list[Band], parts: np.ndarray):
    """Rows of each vector for every cell; ``parts`` has each cell's parts of candidates and of queries."""
    first = np.cumsum(parts.prod(0)) - parts.prod(0)

    def run(batches):
        for ids, vectors, of, query in _read(batches):
            raw = np.array([v.tobytes() for v in vectors], object)
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            for side, rows, cells in _cells(bands, vectors, of, query):
                own, others = parts[int(side)][cells], parts[1 - int(side)][cells]
                mine = mixed[rows] % np.maximum(own, 1)
                for other in range(int(others.max(initial=0))):
                    some = np.flatnonzero(others > other)
                    part = mine[some] * others[some] + other if side else other * own[some] + mine[some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first[cells[some]] + part), pa.array(np.full(len(some), side)),
                         pa.array(ids[rows[some]]), pa.array(raw[rows[some]], pa.binary())],
                        ["cell", "query", "vec_id", "vector"])
    return run


def _search(nearest: int):
    def run(table: pa.Table) -> pa.Table:
        ids, query = table["vec_id"].to_numpy(), table["query"].to_numpy()
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
        base, base_ids = vectors[~query], ids[~query]
        found = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        for low in range(0, int(query.sum()) if len(base) else 0, 256):
            some, some_ids = vectors[query][low: low + 256], ids[query][low: low + 256]
            score = some @ base.T
            score[some_ids[:, None] == base_ids[None, :]] = -np.inf
            kept = min(nearest, len(base))
            least = np.partition(score, len(base) - kept, axis=1)[:, len(base) - kept]
            for q, own, row, limit in zip(some_ids, some, score, least, strict=True):
                # Products are taken anew row by row, so that equal vectors tie exactly.
                near = np.flatnonzero((row >= limit - 1e-9 * max(1.0, abs(limit))) & (row > -np.inf))
                exact = (base[near] * own).sum(1)
                best = np.lexsort((base_ids[near], -exact))[:nearest]
                found["query_id"].append(np.full(len(best), q))
                found["vec_id"].append(base_ids[near][best])
                found["score"].append(exact[best])
        return pa.table({k: pa.array(np.concatenate(v)) for k, v in found.items()})
    return run


def _bands(whole: DataFrame, nearest: int) -> list[Band]:
    """Bands of (vec_id, embedding, query, length, band), with ranges that find enough true neighbours."""
    def some(rows: DataFrame, n: int) -> list:
        return rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).select("vec_id", "embedding").collect()

    bands = []
    for r in whole.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect():
        curves = None
        if r.n > GROUP_ROWS:
            sample = np.array([x.embedding for x in some(whole.where(F.col("band") == r.band), SAMPLE)])
            curves = Curves(lift(sample, r.longest))
        bands.append(Band(r.band, r.longest, curves))
    large = [band for band in bands if band.curves]
    asked = some(whole.where("query"), QUERIES) if large else []
    if asked:
        ids, queries = np.array([x.vec_id for x in asked]), np.array([x.embedding for x in asked])
        rank = F.row_number().over(Window.partitionBy("band", "query").orderBy(F.desc("score"), "keys"))
        true = (whole.drop("length").mapInArrow(_true_neighbours(large, ids, queries, nearest),
                                                "band long, query long, score double, keys array<long>")
                .withColumn("rank", rank).where(F.col("rank") <= nearest).collect())
        for k, band in enumerate(large):
            found = [x for x in true if x.band == k]
            if found:
                keys = band.curves.keys(lift(queries))
                band.curves.choose_ranges(keys[:, [x.query for x in found]], np.array([x.keys for x in found]).T)
    return bands


def nearest_neighbours(vectors: DataFrame, query: Column, nearest: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest vectors found for each query.

    ``vectors`` has (vec_id, embedding); rows for which ``query`` is true are
    searched for among all rows with another vec_id. Nearest is the largest
    inner product, in double precision; ties go to the smaller vec_id. Vectors
    that are null, zero, of another length than most, or that hold a null or
    non-finite component take no part; nor do rows without vec_id. Of rows that
    share a vec_id the nearest counts.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"),
                           F.coalesce(query, F.lit(False)).alias("query")).where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    widths = whole.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    most = widths.orderBy(F.desc("n"), "width").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    whole = (whole.where(F.size("embedding") == most.width)
             .withColumn("length", F.least(F.greatest(length, F.lit(1e-150)), F.lit(1e150)))
             .withColumn("band", F.floor(F.log2("length") + 0.5).cast("long")))
    bands = _bands(whole, nearest)
    whole = whole.drop("length")
    counts = np.zeros((2, sum(int(np.prod(b.shape)) for b in bands)), np.int64)
    for r in (whole.mapInArrow(_count(bands), "cell long, rows long, queries long")
              .groupBy("cell").agg(F.sum("rows").alias("n"), F.sum("queries").alias("queries")).collect()):
        counts[:, r.cell] = r.n, r.queries
    dealt = whole.mapInArrow(_deal(bands, -(-counts // GROUP_ROWS)),
                             "cell long, query boolean, vec_id long, vector binary")
    found = (dealt.groupBy("cell").applyInArrow(_search(nearest), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth id of the ``embeddings`` table below ``root``."""
    return nearest_neighbours(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0)
