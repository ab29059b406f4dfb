import random

import numpy as np

from reelstats.llm import language_id as li
from tests.llm.tables import ODD_TEXTS, documents

WORDS = {"aa": "the and with that from house".split(), "bb": "der und mit das von haus".split(),
         "cc": "le et avec que maison été".split()}


def corpus(spark, n, seed):
    rng = random.Random(seed)
    langs = [rng.choice(list(WORDS)) for _ in range(n)]
    return documents(spark, [" ".join(rng.choices(WORDS[k], k=rng.randint(3, 40))) for k in langs], langs=langs)


def test_held_out_accuracy_and_sparse_weights(spark):
    model = li.train_language_model(corpus(spark, 400, 1))
    rows = li.identify_languages(corpus(spark, 200, 2), model, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert (model.weights == 0).mean() > 0.9 and model.languages == ["aa", "bb", "cc"]


def test_odd_texts_and_nothing_learnt(spark):
    model = li.train_language_model(corpus(spark, 60, 3))
    rows = {r.doc_id: r for r in li.identify_languages(documents(spark, ODD_TEXTS + ["123 !?"]), model, ["doc_id"]).collect()}
    assert [i for i, r in rows.items() if r.lang_pred == "und"] == [0, 1, 2, 12, 13, 14]
    none = li.train_language_model(documents(spark, ["a", None]))
    assert {r.lang_pred for r in li.identify_languages(documents(spark, ["abc"]), none, ["doc_id"]).collect()} == {"und"}
    assert li.identify_languages(documents(spark, []), model, ["doc_id"]).count() == 0


def test_pieces_of_long_texts_give_the_same_counts(monkeypatch):
    text = "Ab é\U0001f600c " * 50
    whole = li.ngram_counts(text)
    monkeypatch.setattr(li, "PIECE", 7)
    assert (li.ngram_counts(text) == whole).all()
