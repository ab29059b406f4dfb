import random

import numpy as np

from reelstats.llm import near_duplicates as nd
from reelstats.llm.words import WordHasher
from tests.llm.tables import ODD_TEXTS, documents, sentence


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").split(" ")
    words = [w for w in words if w.strip("\n\r")]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def components(texts):
    """Smallest reachable index of each text, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for words in (4, 12, 60, 300):
        base = sentence(rng, words).split(" ")
        for _ in range(25):  # copies of one text that differ from each other more than from it
            copy = list(base)
            for _ in range(words // 30):
                copy[rng.randrange(words)] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
        chain = list(base)
        for k in range(12):  # each close to the one before only
            chain[k * words // 12] = f"step{k}"
            texts.append(" ".join(chain).upper())
    texts += [sentence(rng, 50) for _ in range(20)]
    rng.shuffle(texts)
    sizes, roots = components(texts)
    got = {r.doc_id: r for r in nd.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == roots
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_large_clusters_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(nd, "TILE_ENTRIES", 16)
    rng = random.Random(8)
    base = sentence(rng, 80).split(" ")
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(80)]
    assert {r.component_id for r in nd.near_duplicates(documents(spark, texts)).collect()} == {0}


def test_marks_keep_all_members_and_few_others(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "entry")
    members = rows.where("entry % 10 = 0")
    kept = {r.entry for r in nd._marked(rows, members).collect()}
    assert kept >= set(range(-5000, 5000, 10)) and len(kept) < 1020
    assert nd._marked(rows, members.limit(0)).count() == 0


def test_odd_texts(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(documents(spark, ODD_TEXTS)).collect()}
    assert got[0] == (0, 0) and got[1] == (0, 1) and got[2] == (0, 2) and got[12] == (0, 12)
    assert got[3] == got[4] == got[11] == (1, 3)
    assert got[10] == (1, 10)


def test_empty_table_and_missing_ids(spark):
    assert nd.near_duplicates(documents(spark, [])).count() == 0
    rows = nd.near_duplicates(documents(spark, ["a b", "a b", "c d", "c d"], ids=[None, 4, None, None])).collect()
    assert sorted((r.component_id or 0, r.kept) for r in rows) == [(0, True), (0, True), (4, False), (4, True)]


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 2**63, 4000).astype(np.uint64))
    b = np.concatenate([a[:3000], np.unique(rng.integers(0, 2**63, 1000).astype(np.uint64))])
    one = np.array([0])
    ra, rb = nd.registers(a, one), nd.registers(b, one)
    assert (nd.merge_registers(ra, rb) == nd.registers(np.union1d(a, b), one)).all()
    guess = nd.estimate_similarity(ra[0], rb[0], len(a), len(b))
    assert abs(guess - 0.6) < 0.15


def test_word_hashes_follow_the_word_rule():
    hasher = WordHasher()
    texts = [b"Ab aB", b"", b"ab\x0bcd", "é É".encode()]
    offsets = np.cumsum([0] + [len(t) for t in texts])
    words, bounds = hasher(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert bounds.tolist() == [0, 2, 2, 4, 6]
    assert words[0] == words[1] == words[2] and len(set(words.tolist())) == 4
