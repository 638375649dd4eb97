"""Prepare a document corpus for training: rank, de-duplicate, decontaminate, encode.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns what it keeps.  All but the last return the columns of
``documents``.  Between stages the documents are written as Parquet, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import bpe, decontamination, exact_dedup, quality, simhash
from tidewater.llm.jobs import MAX_BITS, SHINGLE_WORDS, TOKENIZER, table
from tidewater.llm.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return quality.drop_poor(docs, quality.train(docs, table(spark, data_dir, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_first(docs, exact_dedup.corpus_groups(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode_texts(docs, bpe.read_tokenizer(TOKENIZER)).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
