"""Token ids of a corpus in compact files, in the order of document ids.

The ids of all documents are counted first; the counts give one canonical
Huffman code for the corpus, with at most 16 bits per id. Documents are then
range-partitioned by id, encoded and written as Parquet rows, each of which is
a block of whole documents that can be decoded by itself: its bits, the bit at
which every 512th id begins, and the documents' ids and lengths. The code is
written beside the blocks as one row per token id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path
from reelstats.llm.encoding import WordEncoder
from reelstats.llm.huffman import Codec, code_lengths
from reelstats.llm.words import text_chunks

END_ID = 1
BLOCK_BYTES = 1 << 22
BLOCKS = ("part int, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "checkpoints array<long>, bits binary")


def _documents(batch: pa.RecordBatch, encoder: WordEncoder, end_id: int
               ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(document ids, token ids, ends of documents) of runs of whole documents."""
    for low, high, data, offsets in text_chunks(batch.column("text"), BLOCK_BYTES):
        ids, bounds = encoder(data, offsets)
        ends = bounds[1:] + np.arange(1, high - low + 1)
        yield batch.column("doc_id").slice(low, high - low), np.insert(ids, bounds[1:], end_id), ends


def _count(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = WordEncoder.shared(path), np.zeros(end_id + 1, np.int64)
        for batch in batches:
            total[end_id] += batch.num_rows
            for _, _, data, offsets in text_chunks(batch.column("text"), BLOCK_BYTES):
                more = encoder.counts(data, offsets)
                total = np.pad(total, (0, max(0, len(more) - len(total))))
                total[: len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])
    return run


def _encode(path: str, end_id: int, code):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, codec, start = WordEncoder.shared(path), Codec(code.value), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for doc_ids, ids, ends in _documents(batch, encoder, end_id):
                bits, checkpoints = codec.encode(ids)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "part_start": start, "n_tokens": len(ids), "doc_ids": doc_ids.to_pylist(),
                    "lengths": np.diff(ends, prepend=0), "checkpoints": checkpoints, "bits": bits}],
                    schema=_schema())
                start += len(ids)
    return run


def _schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs),
                      ("lengths", longs), ("checkpoints", longs), ("bits", pa.binary())])


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, below ``path``.

    ``tokenizer`` is a file with a vocabulary of words (see ``encoding``) that
    all executors can read. A null text counts as empty. Documents are in
    ascending order of ``doc_id``, null first; rows that repeat an id follow
    each other in the order of their texts. Other columns aren't read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = (texts.mapInArrow(_count(tokenizer, end_id), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toArrow())  # as many rows as the vocabulary has, at most
    ids = counts["id"].to_numpy()
    total = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    total[ids] = counts["n"].to_numpy()
    lengths = code_lengths(total)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in ids], "id long, bits int").write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(lengths)
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encode(tokenizer, end_id, code), BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _decode(code, summary: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths = cell["lengths"].values.to_numpy()
                ids = codec.decode(cell["bits"].as_py(), cell["checkpoints"].values.to_numpy(), cell["n_tokens"].as_py())
                ends = np.cumsum(lengths)
                start = pa.array(ends - lengths + cell["start"].as_py())
                if summary:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    last = pa.array([zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(ends - lengths, ends, strict=True)],
                                    pa.int64())
                else:
                    last = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                                    pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([cell["doc_ids"].values, start, pa.array(lengths), last],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32" if summary else "ids"])
    return run


def read_token_files(spark: SparkSession, path: str, summary: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files.

    ``start`` is the number of ids of all documents before it. With
    ``summary`` the ids are replaced by ``ids_crc32``, the CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(f"{path}/code").toArrow()
    lengths = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.uint8)
    lengths[rows["id"].to_numpy()] = rows["bits"].to_numpy()
    code = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per task that wrote blocks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    last = "ids_crc32 long" if summary else "ids array<int>"
    return (blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start"))
            .mapInArrow(_decode(code, summary), f"doc_id long, start long, n_tokens long, {last}"))


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of the ``documents`` table below ``root`` and sum up what they hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "token_files")
    write_token_files(spark.read.parquet(table_path(root, "documents")), path, tokenizer)
    return read_token_files(spark, path, summary=True)
