"""Small tables for the tests; all texts are made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None, sources=None, langs=None, extra: bool = True):
    """A documents table of the given texts, with a column whose name often clashes."""
    rows = []
    for i, text in enumerate(texts):
        rows.append((ids[i] if ids else i, text, langs[i] if langs else None,
                     sources[i] if sources else None, len(text or "")))
    df = spark.createDataFrame(rows, DOCUMENTS)
    return df.selectExpr("*", "'x' AS size", "1 AS target", "2 AS n_lines") if extra else df


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(words))


ODD_TEXTS = [None, "", " \t\r\n ", "a", "A", "é É", "x y z", "a\n\nb\n", "\U0001f600 ok", "one two three four",
             "long " * 30000, "a", None, "\n"]
