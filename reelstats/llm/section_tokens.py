"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections one by one gives other tokens than the whole text has. Here
the sections are joined, encoded once, and each token's byte span is laid over
the sections' spans. A token that crosses a boundary is allocated by a rule:

* ``first``: to the section with its first byte;
* ``last``: to the section with its last byte;
* ``share``: to each section in proportion to its bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import table_path
from reelstats.functions.text import WHITE_SPACE

# How a text is split before byte pairs are merged: contractions, letters, digits, other signs, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "share")
# Longer runs of white space are cut off before the pattern is applied, which nests with their length.
LONG_SPACE = re.compile("[" + re.escape(WHITE_SPACE) + "]{1000,}")


def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the number of bytes of each id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, whatever white space it holds.

    The pattern takes a run of white space as one piece, without its last
    character if something follows. Long runs are encoded as such pieces directly.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done: run.start()])
        ids += encoding._encode_single_piece(text[run.start(): end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def allocate(ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the bytes at which tokens and sections end.

    An empty section has none. Counts add up to the number of tokens.
    """
    if rule == "first":
        upto = np.searchsorted(np.concatenate([[0], ends[:-1]])[: len(ends)], section_ends, "left")
    elif rule == "last":
        upto = np.searchsorted(ends, section_ends, "right")
    else:
        upto = np.interp(section_ends, np.concatenate([[0], ends]), np.arange(len(ends) + 1))
    return np.diff(upto, prepend=0).astype(np.float64)


def _count(path: str, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = load_encoding(path)
        for batch in batches:
            counts, bounds = [np.zeros(0)], [0]
            for row in batch.column("_sections"):
                parts = row.as_py() or []
                spans = np.cumsum([len((p or "").encode()) for p in parts], dtype=np.int64)
                ids = encode(encoding, "".join(p or "" for p in parts))
                counts.append(allocate(np.cumsum(sizes[ids]), spans, rule))
                bounds.append(bounds[-1] + len(parts))
            tokens = pa.ListArray.from_arrays(np.array(bounds, np.int32), pa.array(np.concatenate(counts)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens], ["doc_id", "tokens"])
    return run


def count_section_tokens(documents: DataFrame, sections: Column, ranks: str, rule: str = "first") -> DataFrame:
    """(doc_id, section, n_tokens, doc_tokens) of every section of every document.

    ``sections`` is an array of strings whose concatenation is the document;
    they are numbered from 0. Null sections count as empty, and a null array
    has no sections. ``ranks`` is a rank file of a byte-level vocabulary that
    all executors can read. Rows that repeat a doc_id are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), sections.alias("_sections")).mapInArrow(
        _count(ranks, rule), "doc_id long, tokens array<double>")
    return counted.select(
        "doc_id", F.posexplode("tokens").alias("section", "n_tokens"),
        F.aggregate("tokens", F.lit(0.0), lambda a, b: a + b).alias("doc_tokens"))


def document_line_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every line of the ``documents`` table below ``root``; a line ends with its LF."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "(?<=\n)", -1)
    return count_section_tokens(spark.read.parquet(table_path(root, "documents")), lines, ranks).select(
        "doc_id", "section", F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("doc_tokens").cast("long").alias("doc_tokens"))
