import math

import numpy as np
import pytest

from reelstats.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def expected(vectors, count):
    """All rows as whole 256ths, their whitened values by a dense eigendecomposition, and the shares."""
    x = np.floor(256 * np.asarray(vectors, np.float32).astype(np.float64))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(x.shape[1], -1))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return x, fit, (x - fit.mean(0)) @ axes / np.sqrt(values), values / fit.var(0).sum()


@pytest.mark.parametrize("rank", [3, 128])
def test_components_equal_a_dense_decomposition(spark, rank):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)) @ np.diag([3, 2, 1.4, 1] + [0.2] * 8) + 1
    vectors[:100] = vectors[0]  # a hot vector
    x, fit, white, shares = expected(vectors, 3)
    rows, info = whitening.whitened_vectors(table(spark, vectors).repartition(40), 3, rank)
    got = np.full((300, 3), np.nan)
    for r in rows.collect():
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.x == x[r.vec_id].tolist() and r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
    assert np.abs(got * np.sign(got[-1]) - white * np.sign(white[-1])).max() < 1e-8
    assert info["n"] == len(fit) and info["sums"] == fit.sum(0).tolist() and info["identity_error"] < 1e-8


def test_spectra_merge_to_the_spectrum_of_all():
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(90, 7)) * 50)
    x[:, 6] = x[:, 5]  # one direction without variance
    whole = whitening.Spectrum(7)
    for part in (x[:1], x[1:40], x[40:40], x[40:]):
        spectrum = whitening.Spectrum(7)
        for row in part:
            spectrum.add(row)
        whole.merge(spectrum)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert np.allclose((whole.vectors * whole.values) @ whole.vectors.T, scatter, atol=1e-9 * scatter.max())


def test_unusable_and_equal_vectors(spark):
    bad = [None, [], [1, None], [1, math.nan], [math.inf, 0], [1, 2, 3]]
    rows, info = whitening.whitened_vectors(table(spark, bad + [[0.5, -0.001]] * 3))
    assert sorted((r.vec_id, r.component, r.whitened, r.explained) for r in rows.collect()) == [
        (i, c, None, 0.0) for i in (6, 7, 8) for c in (1, 2)]
    assert (info["n"], info["sums"], info["identity_error"]) == (1, [128, -1], None)
    rows, info = whitening.whitened_vectors(table(spark, bad[:5]))
    assert rows.count() == 0 and info["n"] == 0


def test_exact_distance_from_the_mean(spark, tmp_path):
    vectors = [[0.1, 0.2], [0.3, -0.4], [0.3, -0.4], [0.9, 0.5]]
    table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    x = [[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors]
    sums = np.array([x[0], x[1], x[3]]).sum(0)
    got = {r.vec_id: r for r in whitening.vector_components(spark, str(tmp_path)).collect()}
    assert [got[i].deviation for i in range(4)] == [int(((3 * np.array(v) - sums) ** 2).sum()) for v in x]
    assert {(r.n, r.component) for r in got.values()} <= {(3, 1), (3, 2)}
