"""Language identification: sparse multinomial regression on character n-grams.

A text's features are its lower-cased runs of one to three characters, hashed
into ``BUCKETS``, weighted by inverse document frequency over all training
documents and scaled to length 1. Weights are learnt document by document with
follow-the-regularised-leader, whose absolute penalty keeps most of them at
exactly zero and whose squared penalty keeps the others small. The scores are
then divided by one temperature, chosen on documents that the fit didn't see,
so that a score of 0.9 is right about nine times in ten.

The fit takes at most about ``SAMPLE`` labelled documents, shared equally by the
languages; document frequencies come from every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import table_path

BUCKETS = 1 << 15
SAMPLE = 4000
EPOCHS = 3
RATE, SMOOTH, ABSOLUTE, SQUARED = 5.0, 1.0, 1e-3, 1e-4
UNKNOWN = "und"
PIECE = 1 << 20


class LanguageModel(NamedTuple):
    """What a prediction needs; sizes are bounded by ``BUCKETS`` and the number of languages."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's character n-grams occur in a text, in pieces to bound memory."""
    total = np.zeros(BUCKETS, np.int64)
    for k in range(0, len(text), PIECE):
        chars = np.frombuffer(text[max(0, k - 2): k + PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        rolled = np.zeros(len(chars), np.uint32)
        for n in range(3):
            rolled = (rolled[: len(chars) - n] * np.uint32(0x01000193)) ^ chars[n:] * np.uint32(0x9E3779B1)
            # The two characters before a piece complete its n-grams, but were counted themselves.
            fresh = rolled[max(0, min(k, 2) - n):]
            total += np.bincount((fresh * np.uint32(0x85EBCA6B)) >> np.uint32(17), minlength=BUCKETS)
    return total


def features(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights scaled to length 1 (all 0 for an empty text)."""
    weighted = np.log1p(counts) * rarity
    return weighted / max(np.sqrt(weighted @ weighted), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights (buckets by classes) from sparse rows (buckets, values) and their classes."""
    gathered = np.zeros((BUCKETS, classes))
    squares = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > ABSOLUTE,
                        (np.sign(z) * ABSOLUTE - z) / ((SMOOTH + np.sqrt(n)) / RATE + SQUARED), 0.0)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            z, n = gathered[at], squares[at]
            w = weights(z, n)
            error = softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            more = n + gradient ** 2
            gathered[at] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / RATE * w
            squares[at] = more
    return weights(gathered, squares)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the scores' probabilities fit the labels best."""
    if not len(labels):
        return 1.0
    grid = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; the number of texts as bucket -1."""
    found, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        texts += batch.num_rows
        for text in batch.column("text"):
            found += ngram_counts(text.as_py() or "") > 0
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(texts, found))],
                                     ["bucket", "n"])


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [ngram_counts(t.as_py() or "") for t in batch.column("text")]
        at = [np.flatnonzero(c) for c in counts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([a.astype(np.uint16).tobytes() for a in at], pa.binary()),
             pa.array([c[a].astype(np.float32).tobytes() for c, a in zip(counts, at, strict=True)], pa.binary())],
            ["lang", "buckets", "counts"])


def train_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from (doc_id, text, lang); rows without text or lang are left out."""
    rows = labelled.select(F.col("doc_id").cast("string"), F.col("text").cast("string"),
                           F.col("lang").cast("string")).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    frequency = (rows.select("text").mapInArrow(_frequencies, "bucket long, n long")
                 .groupBy("bucket").agg(F.sum("n").alias("n")).orderBy("bucket").toArrow()["n"].to_numpy())
    rarity = np.log((frequency[0] + 1) / (frequency[1:] + 1)) + 1
    # A document's own random number decides; it has to be below its language's share.
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / len(languages) / sizes[lang])])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / F.lit(float(1 << 53))
    chosen = (rows.where(draw < share[F.col("lang")]).select("text", "lang")
              .mapInArrow(_sparse, "lang string, buckets binary, counts binary").toArrow().to_pylist())
    chosen.sort(key=lambda r: (r["lang"], r["buckets"], r["counts"]))
    data = []
    for r in chosen:
        at = np.frombuffer(r["buckets"], np.uint16).astype(np.int64)
        values = np.log1p(np.frombuffer(r["counts"], np.float32)) * rarity[at]
        data.append((at, values / max(np.sqrt(values @ values), 1e-12)))
    labels = np.array([languages.index(r["lang"]) for r in chosen], int)
    apart = np.arange(len(data)) % 4 == 3
    weights = fit([d for d, a in zip(data, apart, strict=True) if not a], labels[~apart], len(languages))
    scores = np.array([data[i][1] @ weights[data[i][0]] for i in np.flatnonzero(apart)]).reshape(-1, len(languages))
    return LanguageModel(languages, rarity, weights.astype(np.float32), calibrate(scores, labels[apart]))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, rarity, weights, temperature = model.value
        for batch in batches:
            found, sure = [], []
            for cell in batch.column("_text"):
                text = cell.as_py() or ""
                if not languages or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                chance = softmax(features(ngram_counts(text), rarity).astype(np.float32) @ weights / temperature)
                found.append(languages[int(chance.argmax())])
                sure.append(min(1.0, float(chance.max())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                [*batch.schema.names[:-1], "lang_pred", "score"])
    return run


def identify_languages(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` and 0; so does every text
    if nothing was learnt. Only the text is used for a prediction.
    """
    kept = documents.select(*keep, F.col("text").cast("string").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    held = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return kept.mapInArrow(_predict(held), f"{schema}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is among the quarter that training leaves out; a null id isn't."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of the ``documents`` table below ``root``."""
    documents = spark.read.parquet(table_path(root, "documents")).withColumn("held_out", held_out(F.col("doc_id")))
    model = train_language_model(documents.where("not held_out"))
    return identify_languages(documents, model, ["doc_id", "held_out"])
