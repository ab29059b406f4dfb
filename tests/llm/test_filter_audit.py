import random
import re
from itertools import permutations

import numpy as np

from reelstats.llm import filter_audit
from reelstats.llm.words import WordHasher
from tests.llm.tables import ODD_TEXTS, documents, sentence


def fails(i, texts, ids):
    text = texts[i] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and j < ids[i] for t, j in zip(texts, ids, strict=True))}


def expected(texts, ids, sources, good, toxic):
    """Apply every order to the documents themselves."""
    failed = [fails(i, texts, ids) for i in range(len(texts))]
    rows, total = {}, {}
    for part in {s or "" for s in sources}:
        of = [i for i, s in enumerate(sources) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = set(of)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if failed[i][f]}
                late = [i for i in of if i not in left and failed[i][f]]
                left -= gone
                only = [i for i in of if failed[i][f] and sum(failed[i].values()) == 1]
                rows[part, "".join(order), step] = [len(left), len(gone), len(late), len(only),
                                                    len(gone & good), len(gone & toxic)]
                total[part, f] = total.get((part, f), 0) + len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_order_as_if_applied(spark):
    rng = random.Random(13)
    texts = [sentence(rng, rng.choice([3, 49, 50, 80])) + rng.choice(["", "", " #", " ÀÉ|", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2])
             for _ in range(150)] + [" ".join(["Same", "word"] * 40)] * 5 + ODD_TEXTS
    texts += rng.choices(texts, k=60)
    ids = rng.sample(range(1000), len(texts))
    sources = rng.choices(["web", "books", "", None, "x"], k=len(texts))
    labels = [(ids[i], rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)] + [(5000, 1, 1), (None, 1, 1)]
    at = {d: i for i, d in enumerate(ids)}
    good, toxic = ({at[x[0]] for x in labels if x[k] == 1 and x[0] in at} for k in (1, 2))
    got = filter_audit.filter_interactions(documents(spark, texts, ids, sources),
                                           spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    assert rows == expected(texts, ids, sources, good, toxic)


def test_words_with_one_hash_are_told_apart():
    words = ["a", "b", "a", "abcdefgh1", "abcdefgh2", "abcdefgh1", "x" * 90, "x" * 89 + "y", "x" * 90]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    hasher = WordHasher(fold=False)
    hashes, _ = hasher(data, np.array([0, len(data)]))
    table = filter_audit.WordTable(data, *hasher.spans)
    for h in (hashes, np.zeros_like(hashes)):
        assert table.firsts(h, np.zeros(len(h), np.int64)).sum() == len(set(words))


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(documents(spark, []), labels).count() == 0
    rows = filter_audit.filter_interactions(documents(spark, ["same"] * 3, ids=[None, 4, 4]), labels).collect()
    assert len(rows) == 600 and {(r.removed, r.good_lost) for r in rows if r.filter_order == "EABCD" and r.step == 1} == {(2, 0)}
