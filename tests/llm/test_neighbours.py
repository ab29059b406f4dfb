import numpy as np
import pyarrow as pa

from reelstats.llm import neighbours
from reelstats.llm.neighbours import hilbert_index, nearest_neighbours


def test_neighbours_on_the_curve_are_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(cells, 2)
    assert sorted(index) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 150)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(20, 12))[rng.integers(0, 20, 2000)] + 0.3 * rng.normal(size=(2000, 12))).round(3)
    vectors[50:80] = vectors[50]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, rank string")
    rows = nearest_neighbours(df, neighbours.F.col("vec_id") % 20 == 0, 10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 2000, 20):
        score = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(2000), -score)) if i != q][:10]
        hits += len({v for v, _ in found[q]} & set(order))
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
        assert all(abs(s - score[v]) < 1e-12 for v, s in found[q])
    assert hits >= 900


def test_recall_when_few_vectors_are_much_longer(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 1000)
    monkeypatch.setattr(neighbours, "SAMPLE", 500)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 24))[rng.integers(0, 40, 12000)] + 0.3 * rng.normal(size=(12000, 24))
    vectors /= np.sqrt((vectors ** 2).sum(1, keepdims=True))
    vectors[rng.choice(12000, 60, replace=False)] *= 10
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, neighbours.F.col("vec_id") % 60 == 0, 10).collect()}
    hits = 0
    for q in range(0, 12000, 60):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += sum((q, i) in found for i in np.argsort(-score)[:10].tolist())
    assert hits >= 0.93 * 2000


def test_copies_do_not_all_meet_in_one_group(spark, monkeypatch):
    def sizes(nearest):
        def run(table):
            return pa.table({"query_id": table["cell"][:1], "vec_id": [0], "score": [float(table.num_rows)]})
        return run

    monkeypatch.setattr(neighbours, "GROUP_ROWS", 200)
    monkeypatch.setattr(neighbours, "_search", sizes)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(20, 12))[rng.integers(0, 20, 6000)] + 0.1 * rng.normal(size=(6000, 12))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    groups = nearest_neighbours(df, neighbours.F.col("vec_id") % 20 == 0).collect()
    assert max(r.score for r in groups) <= 2 * 200 * 1.2


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0]),
            (6, [float("inf"), 1.0]), (7, [2.0, 1.0]), (None, [1.0, 1.0]), (7, [2.0, 1.0]), (8, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, neighbours.F.lit(True)).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 7, 4.0), (7, 1, 0, 4.0)]
    assert nearest_neighbours(df.where("false"), neighbours.F.lit(True)).count() == 0
