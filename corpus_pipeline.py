"""From raw documents to token files, in five stages.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet to the shared folder and reads it again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, table_path
from reelstats.llm.decontamination import find_items
from reelstats.llm.language_id import UNKNOWN, held_out, identify_languages, train_language_model
from reelstats.llm.mixing import mixed_documents
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.token_files import read_token_files, write_token_files

TOKENIZER = "word_bpe_49k.json"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told; texts without letters go.

    If no document has a language to learn from, all texts with letters stay.
    """
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs.withColumn("_kept", F.struct(*docs.columns)), model, ["_kept"]).where(
        F.col("lang_pred") != UNKNOWN).select("_kept.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    found = find_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; the result has each document's place, length and checksum in them."""
    path = fresh_dir(spark, "corpus_tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path, summary=True)


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("benchmark", without_benchmark),
          ("mixing", mixed), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    where = fresh_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{where}/{number}")
        docs = spark.read.parquet(f"{where}/{number}")
    return docs
