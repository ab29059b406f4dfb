import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstats.llm import language_model as lm
from tests.llm.tables import ODD_TEXTS, documents


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_model(spark, order):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("a b c d e rare1 rare2".split(), [9, 7, 5, 3, 2, .1, .1], k=rng.randint(0, 30)))
             for _ in range(80)] + ODD_TEXTS
    got = {r.doc_id: r for r in lm.score_documents(documents(spark, texts), F.col("doc_id") % 4 == 1, order).collect()}
    fold = lambda w: bytes(c + 32 if 65 <= c <= 90 else c for c in w)
    tokens = [[b"<s>", *map(fold, (t or "").encode().split()), b"</s>"] for t in texts]
    one, grams, states = Counter(), Counter(), Counter()
    for i, t in enumerate(tokens):
        if i % 4 != 1:
            one.update(t[1:])
            for n in range(2, order + 1):
                grams.update(tuple(t[k:k + n]) for k in range(len(t) - n + 1))
                states.update(tuple(t[k:k + n - 1]) for k in range(len(t) - n + 1))
    n, v = sum(one.values()), len(one)
    for i, t in enumerate(tokens):
        base = score = 0.0
        for k, w in enumerate(t[1:], 1):
            base += math.log10((one[w] + 0.5) / (n + 0.5 * (v + 1)))
            p = (one[w] - lm.DISCOUNT) / (n + 1) if one[w] else (v * lm.DISCOUNT + 1) / (n + 1)
            for h in (tuple(t[k - m:k]) for m in range(1, min(order - 1, k) + 1)):
                p = lm.SHARE * grams[*h, w] / states[h] + (1 - lm.SHARE) * p if states[h] else p
            score += math.log10(p)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t) - 1, sum(one[w] > 0 for w in t[1:]), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_the_second_word_back_counts(spark, tmp_path):
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    learnt = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 != 1][:20]
    texts = ["a b c", "a b d"] + ["a b c", "x b d"] * 10
    documents(spark, texts, ids=held + learnt, extra=False).write.parquet(str(tmp_path / "documents.parquet"))
    score = {r.doc_id: r.score for r in lm.document_scores(spark, str(tmp_path)).collect()}
    assert score[held[0]] > score[held[1]] + 0.1


def test_longer_contexts_use_the_shorter_ones_behind_them(spark):
    df = documents(spark, ["a b c", "a b c", "x b d"] * 5)
    two, three = ({r.doc_id: r.score for r in lm.score_documents(df, F.lit(False), n).collect()} for n in (2, 3))
    assert all(three[i] > two[i] for i in two)


def test_probabilities_of_a_context_add_up_to_one():
    counts = np.array([4, 3, 1, 0])  # three seen words and the unseen class
    p = 10 ** lm.log_probabilities([counts, np.array([2, 0, 1, 0])], [counts, np.full(4, 3)], 8 - 1 + 1, 3)
    assert abs(p.sum() - 1) < 0.02


def test_totals_pass_32_bits():
    cuts = np.array([0, 1, 2])
    got = lm._answer(1, 5)(pa.table({"block": [0, 1], "bucket": [0, 0], "keys": lm._pack(np.array([7, 7]), cuts, lm.KEY_BYTES),
                                  "counts": lm._pack(np.array([3_000_000_000] * 2), cuts, 4)}))
    assert lm._unpack(got["totals"], 5)[0].tolist() == [6_000_000_000] * 2
    assert sum(got["tokens"].to_pylist()) == 6_000_000_000


@pytest.mark.parametrize("width", [4, 5, 8])
def test_packed_cells_come_back(width):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << (8 * width - 1), 1000, np.uint64)
    cuts = np.array([0, 1, 1, 400, 1000])
    cells = lm._pack(values, cuts, width)
    for some in (cells, pa.chunked_array([cells[:2], cells[2:]])):
        got, where = lm._unpack(some, width)
        assert (got == values).all() and (where == cuts).all()
    assert (lm._unpack(cells[3:], width)[0] == values[400:]).all()


def test_empty_table(spark):
    assert lm.score_documents(documents(spark, []), F.lit(None).cast("boolean")).count() == 0
