import random
import re

import numpy as np
import pytest

from reelstats.llm import repeated_passages
from reelstats.llm.words import WordHasher
from tests.llm.tables import ODD_TEXTS, documents, sentence


def expected(texts, ids, window):
    """Look every window up among those of all documents."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    order = [float("inf") if i is None else i for i in ids]
    first = {}
    for w, i in zip(words, order, strict=True):
        for k in range(len(w) - window + 1):
            run = tuple(w[k: k + window])
            first[run] = min(first.get(run, i), i)
    out = []
    for w, i in zip(words, order, strict=True):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k: k + window])] < i:
                gone.update(range(k, k + window))
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def check(spark, texts, ids, window):
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts, ids), window).collect()
    assert rows[0].size == "x" and rows[0].target == 1
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows), key=repr)
    assert got == sorted(((i, *e) for i, e in zip(ids, expected(texts, ids, window), strict=True)), key=repr)
    return sum(r.n_removed for r in rows)


@pytest.mark.parametrize("window", [50, 12])
def test_equals_a_lookup_of_every_window(spark, window):
    rng = random.Random(window)
    passages = [sentence(rng, rng.choice([window - 1, window, window + 1, 2 * window, 150])) for _ in range(12)]
    texts = []
    for _ in range(200):
        parts = rng.choices([*passages, None], k=rng.randint(1, 5))
        text = rng.choice([" ", "\n", " \t "]).join(p or sentence(rng, rng.randint(0, 60)) for p in parts).split(" ")
        for _ in range(rng.choice([0, 0, 1, 4])):  # edits, as in near copies
            text[rng.randrange(len(text))] = "edited"
        texts.append(" ".join(text))
    texts += ODD_TEXTS + ["a b " * 200, "b a " * 200, "A b " * 200] + texts[:20]
    ids = rng.sample(range(10000), len(texts))
    ids[3] = ids[9] = ids[-1] = None
    ids[30] = ids[31]
    assert check(spark, texts, ids, window)


def test_common_start_and_end(spark):
    rng = random.Random(1)
    base = sentence(rng, 300).split(" ")
    texts = [" ".join(base[a:b]) for a in range(0, 120, 17) for b in range(150, 300, 31)]
    check(spark, texts, list(range(len(texts)))[::-1], 50)


def test_no_documents(spark):
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).count() == 0
    assert repeated_passages.remove_repeated_passages(documents(spark, [None, "a b"])).count() == 2


def test_smallest_of_neighbours():
    values = np.random.default_rng(0).integers(0, 99, 40)
    for width in range(1, 20):
        assert repeated_passages.sliding_minimum(values, width).tolist() == [
            min(values[i: i + width]) for i in range(len(values) - width + 1)]


def test_run_hashes_depend_on_the_words_alone():
    hasher = WordHasher(fold=False)
    data = np.frombuffer(b"q a b c a b c b", np.uint8)
    runs = repeated_passages.WordRuns(hasher(data, np.array([0, len(data)]))[0], hasher)
    hashes = runs(np.arange(6), 3)
    assert hashes[1] == hashes[4] and len(set(hashes.tolist())) == 5
