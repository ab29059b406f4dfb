import random
from collections import Counter

from reelstats.llm import mixing
from tests.llm.tables import ODD_TEXTS, documents


def shared_out(sizes, weights, most=3):
    """Targets by sharing the excess again until no source is above its limit."""
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = {s: weights[s] for s in sizes if s not in full}
        targets = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s for s, t in targets.items() if t > most * sizes[s]}
        if not above:
            return targets | {s: most * sizes[s] for s in full}
        full |= above


def test_targets_and_taken(spark):
    rng = random.Random(5)
    names = ["b", "a", "é", None, "tiny", "Z"]
    sources = [rng.choices(names, [60, 9, 9, 9, 1, 12])[0] for _ in range(600)] + ["tiny"]
    texts = ["w " * rng.randint(0, 90) for _ in sources]
    df = documents(spark, texts, sources=sources)
    rows = mixing.with_taken(df, mixing.mix_sources(df)).collect()
    assert len(rows) == len(texts) and {r.doc_id: r["size"] for r in rows} == {i: len(t) // 2 for i, t in enumerate(texts)}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = shared_out(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - targets[r.source]) < 1e-6
        assert abs(taken[r.source] - r.target) <= 1
    again = mixing.with_taken(df.repartition(7), mixing.mix_sources(df.repartition(3)))
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in rows)


def test_mixed_documents_repeat_whole_rows(spark):
    df = documents(spark, ["a b c"] * 30 + ["x"], sources=["big"] * 30 + ["small"])
    out = mixing.mixed_documents(df)
    assert out.columns == df.columns
    assert Counter(r.source for r in out.collect())["small"] == 3


def test_odd_tables(spark):
    assert mixing.mixed_documents(documents(spark, [])).count() == 0
    df = documents(spark, ODD_TEXTS)
    rows = mixing.with_taken(df, mixing.mix_sources(df)).collect()
    assert all(r.taken == r["size"] for r in rows)
    same = documents(spark, ["a b c d"] * 40 + ["w " * 900], ids=[None] * 40 + [1], sources=["a"] * 40 + ["b"])
    rows = mixing.with_taken(same, mixing.mix_sources(same)).where("source = 'a'").collect()
    assert {r.taken for r in rows} == {int(rows[0].taken)}
