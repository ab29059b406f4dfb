"""Whitening vectors: uncorrelated components of unit variance, from an incremental eigendecomposition.

A task keeps the eigenvalues and eigenvectors of the scatter of the vectors it
has read. Each further vector, centred, is a rank-one change of the scatter: the
new eigenvalues are the roots of a secular equation, in which values that the
vector doesn't touch, or that are equal, drop out (deflation). Spectra of tasks
are combined in the same way, one eigenvector after the other, in groups, until
one is left. It spans the space in which the exact covariance is then taken in
further passes over all vectors (Rayleigh-Ritz), until the pairs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path

# Directions that a spectrum keeps; vectors of fewer components are held in full.
RANK = 128
# Spectra combined by one task.
FANIN = 16
EPS = np.finfo(np.float64).eps
# Passes over the vectors end when the leading pairs are this exact.
TOLERANCE, MAX_PASSES = 1e-12, 100


def secular_roots(d: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + rho z z', and their distances to each of d.

    ``d`` rises strictly, ``rho`` is positive and no ``z`` is 0, so one root lies
    between any two neighbours and one above the last. A root is sought as its
    distance to the nearer neighbour, which keeps small distances exact.
    """
    n, weight = len(d), rho * z ** 2
    gap = np.append(d[1:] - d[:-1], weight.sum())
    rows = np.arange(n)
    middle = 1 + (weight / (d - (d + gap / 2)[:, None])).sum(1)
    right = (middle < 0) & (rows < n - 1)
    pole = d - d[rows + right][:, None]
    low, high = np.where(right, -gap / 2, np.where(middle < 0, gap / 2, 0)), np.where(right, 0, np.where(middle < 0, gap, gap / 2))
    root = (low + high) / 2
    below, last = rows <= rows[:, None], rows == n - 1
    for _ in range(100):
        away = pole - root[:, None]
        parts = weight / away
        value, size = 1 + parts.sum(1), 1 + np.abs(parts).sum(1)
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        parts /= away
        slope, slope_below = parts.sum(1), (parts * below).sum(1)
        found = np.abs(value) <= EPS * (16 * size + 4 * slope * np.abs(root))
        if found.all():
            break
        one, two = away[rows, rows], away[rows, np.minimum(rows + 1, n - 1)]
        with np.errstate(all="ignore"):
            # A constant and the two poles beside the root, through this value and the slopes of either side.
            a, b = (one + two) * value - one * two * slope, one * two * value
            c = value - one * slope_below - two * (slope - slope_below)
            square = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - square) / (2 * c), 2 * b / (a + square))
            step = np.where(last, one * value / (value - slope * one), step)
            there = np.where(found, root, root + step)
        root = np.where((there >= low) & (there <= high) & (there != 0), there, (low + high) / 2)
    return d[rows + right] + root, root[:, None] - pole


class Spectrum:
    """Number, mean and scatter of vectors, the scatter as its largest eigenpairs."""

    def __init__(self, width: int, rank: int = RANK) -> None:
        self.rank, self.n, self.mean = min(rank, width), 0, np.zeros(width)
        self.values, self.vectors = np.zeros(0), np.zeros((width, 0))

    def add(self, x: np.ndarray, n: int = 1) -> None:
        """Add ``n`` vectors with the mean ``x``, but not their scatter around it."""
        if self.n:
            self.update(x - self.mean, self.n * n / (self.n + n))
        self.n += n
        self.mean = self.mean + (x - self.mean) * (n / self.n)

    def merge(self, other: "Spectrum") -> None:
        if other.n:
            self.add(other.mean, other.n)
            for value, vector in zip(other.values, other.vectors.T, strict=True):
                if value > 0:
                    self.update(vector, value)

    def update(self, x: np.ndarray, rho: float) -> None:
        """Add ``rho`` x x' to the scatter."""
        z = x @ self.vectors
        rest = x - self.vectors @ z
        again = rest @ self.vectors
        z, rest = z + again, rest - self.vectors @ again
        length, whole = np.sqrt(rest @ rest), np.sqrt(x @ x)
        if length > 1e-10 * whole and self.vectors.shape[1] < len(x):
            self.values = np.append(0.0, self.values)
            self.vectors = np.column_stack([rest / length, self.vectors])
            z = np.append(length, z)
        if whole:
            self._rank_one(z, rho)
        self.values, self.vectors = self.values[-self.rank:], self.vectors[:, -self.rank:]

    def _rank_one(self, z: np.ndarray, rho: float) -> None:
        d, q = self.values, self.vectors
        small = 8 * EPS * max(d[-1], rho * (z @ z))
        touched = np.flatnonzero(rho * np.abs(z) * np.sqrt(z @ z) > small)
        for a, b in zip(touched[:-1], touched[1:], strict=True):
            if d[b] - d[a] <= small:  # turn the two so that only the second is touched
                length = np.hypot(z[a], z[b])
                c, s = z[b] / length, z[a] / length
                q[:, a], q[:, b] = c * q[:, a] - s * q[:, b], s * q[:, a] + c * q[:, b]
                z[a], z[b] = 0, length
        touched = touched[z[touched] != 0]
        if len(touched):
            own = d[touched]
            roots, away = secular_roots(own, z[touched], rho)
            # The vector whose change has exactly these roots: eigenvectors from it are orthogonal.
            between = own - own[:, None]
            np.fill_diagonal(between, 1)
            ratio = away / -between.T
            np.fill_diagonal(ratio, np.diag(away))
            exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z[touched])
            turn = exact[:, None] / away.T
            turn /= np.sqrt((turn ** 2).sum(0))
            q[:, touched] = q[:, touched] @ turn
            d[touched] = roots
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], q[:, order]

    def row(self, key: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([key]), pa.array([self.n]),
             *(pa.array([x.tobytes()], pa.binary()) for x in (self.mean, self.values, self.vectors))],
            ["key", "n", "mean", "values", "vectors"])

    @classmethod
    def of(cls, n: int, mean: bytes, values: bytes, vectors: bytes, rank: int) -> "Spectrum":
        out = cls(len(mean) // 8, rank)
        out.n, out.mean, out.values = n, np.frombuffer(mean).copy(), np.frombuffer(values).copy()
        out.vectors = np.frombuffer(vectors).reshape(len(out.mean), -1).copy()
        return out


SPECTRUM = "key long, n long, mean binary, values binary, vectors binary"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _spectra(width: int, rank: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        spectrum = Spectrum(width, rank)
        for batch in batches:
            for x in _matrix(batch["x"], width).astype(np.float64):
                spectrum.add(x)
        yield spectrum.row(TaskContext.get().partitionId())
    return run


def _combine(rank: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("key").to_pylist()
        spectra = [Spectrum.of(r["n"], r["mean"], r["values"], r["vectors"], rank) for r in rows]
        for other in spectra[1:]:
            spectra[0].merge(other)
        return pa.Table.from_batches([spectra[0].row(rows[0]["key"] // FANIN)])
    return run


def incremental_spectrum(fit: DataFrame, width: int, rank: int = RANK) -> Spectrum:
    """The spectrum of the vectors ``x`` of a table read from files."""
    parts = fit.rdd.getNumPartitions()
    spectra = fit.select("x").mapInArrow(_spectra(width, rank), SPECTRUM)
    while parts > 1:
        spectra = spectra.groupBy(F.expr(f"key div {FANIN}")).applyInArrow(_combine(rank), SPECTRUM)
        parts = -(-parts // FANIN)
    r = spectra.first()
    return Spectrum.of(r.n, r["mean"], r["values"], r.vectors, rank)


def _summed(fit: DataFrame, width: int, measure) -> np.ndarray:
    """The sum of ``measure`` (a matrix) over blocks of all vectors, added up by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch["x"], width).astype(np.float64)) for batch in batches)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])
    sums = fit.select("x").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("at").collect()])


def refined_components(fit: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray, count: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of the covariance and their vectors (columns).

    Each pass takes the covariance times the basis over all vectors. Within the
    basis the pairs are then exact; if they aren't yet in the whole space, the
    products are the next basis.
    """
    width = len(mean)
    for _ in range(MAX_PASSES):
        def product(x: np.ndarray, basis: np.ndarray = basis) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ basis)
        image = _summed(fit, width, product).reshape(width, -1) / n
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1][:count], turn[:, ::-1][:, :count]
        vectors = basis @ turn
        if np.abs(image @ turn - vectors * values).max() <= TOLERANCE * max(values[0], EPS):
            return values, vectors
        basis = np.linalg.qr(image)[0]
    raise RuntimeError(f"the components are not exact after {MAX_PASSES} passes")


def _project(width: int, mean: np.ndarray, axes: np.ndarray, explained: list[float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(explained)
        for batch in batches:
            out = (_matrix(batch["x"], width).astype(np.float64) - mean) @ axes
            rows = np.repeat(np.arange(len(out)), count)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), batch["x"].take(pa.array(rows)),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(out))),
                 pa.array(out.ravel(), from_pandas=True), pa.array(np.tile(explained, len(out)))],
                ["vec_id", "x", "component", "whitened", "explained"])
    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): vectors as whole 256ths, rounded down.

    Null and empty vectors and those with null or non-finite entries are left
    out, and so are vectors of another length than most (of the shorter, if two are as frequent).
    """
    x = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")).where(
        "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    ).select("vec_id", F.expr("transform(embedding, c -> cast(floor(256 * c) as long))").alias("x"))
    most = x.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return x.where(F.size("x") == (most.width if most else 0))


def whitened_vectors(vectors: DataFrame, components: int = 4, rank: int = RANK) -> tuple[DataFrame, dict]:
    """(vec_id, x, component, whitened, explained) of every usable vector and leading component.

    Mean and covariance are those of the distinct vectors, so copies weigh once.
    Components are numbered from 1 by falling variance. A component
    without variance has null in ``whitened``. Rows that repeat a vec_id, or have
    none, are whitened like others. The second result holds the number ``n`` of distinct vectors, their ``sums``
    by dimension, and ``identity_error``, the largest difference between the
    whitened vectors' covariance and the identity, measured over all of them
    (null if no component has variance).
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "whitening")
    usable_vectors(vectors).write.parquet(f"{folder}/all")
    rows = spark.read.parquet(f"{folder}/all")
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    fit = spark.read.parquet(f"{folder}/distinct")
    shape = fit.select(F.size("x").alias("width")).first()
    if shape is None:
        return spark.createDataFrame([], "vec_id long, x array<long>, component int, whitened double, explained double"), {
            "n": 0, "sums": [], "identity_error": None}
    width = shape.width
    spectrum = incremental_spectrum(fit, width, rank)
    exact = [int(r.total) for r in fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(19,0)")).alias("total")).orderBy("at").collect()]
    n, mean = spectrum.n, np.array([s / spectrum.n for s in exact])
    trace = float(_summed(fit, width, lambda x: ((x - mean) ** 2).sum(0)).sum()) / n
    count = min(components, width)
    values, axes = np.zeros(count), np.zeros((width, count))
    if trace:
        basis = spectrum.vectors
        if basis.shape[1] < min(rank, width):  # fewer vectors than dimensions
            basis = np.linalg.qr(np.column_stack([basis, np.eye(width)]))[0][:, :min(rank, width)]
        values, axes = refined_components(fit, n, mean, basis, count)
    alive = values > 1e-12 * max(trace, EPS)
    axes = np.where(alive, axes / np.sqrt(np.where(alive, values, 1)), np.nan)
    error = None
    if alive.any():
        good = axes[:, alive]
        moments = _summed(fit, width, lambda x: np.vstack([np.ones(len(x)), ((x - mean) @ good).T]) @ (x - mean) @ good)
        moments = moments.reshape(-1, good.shape[1]) / n
        error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(good.shape[1])).max())
    shares = [float(v / trace) if trace else 0.0 for v in np.where(alive, values, 0)]
    out = rows.mapInArrow(_project(width, mean, axes, shares),
                          "vec_id long, x array<long>, component int, whitened double, explained double")
    return out, {"n": n, "sums": exact, "identity_error": error}


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Whitened ``embeddings`` below ``root``, with each row's exact distance from the mean.

    ``deviation`` is the sum over the dimensions of (n * x - sum) squared; it is
    null where it needs more than 64 bits.
    """
    rows, fit = whitened_vectors(spark.read.parquet(table_path(root, "embeddings")))
    n = F.lit(fit["n"]).cast("decimal(19,0)")
    sums = F.array(*[F.lit(str(s)).cast("decimal(19,0)") for s in fit["sums"]]).cast("array<decimal(19,0)>")
    apart = F.zip_with("x", sums, lambda x, s: (n * x.cast("decimal(19,0)") - s).cast("decimal(19,0)"))
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + a * a).cast("decimal(38,0)"))
    return rows.select("vec_id", "component", F.lit(fit["n"]).cast("long").alias("n"),
                       square.try_cast("long").alias("deviation"), "whitened", "explained",
                       F.lit(fit["identity_error"]).cast("double").alias("identity_error"))
