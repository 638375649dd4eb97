"""Runnable corpus jobs: each reads the tables of a folder and returns one result.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ...), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``).
Tokenizer files come from the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (bpe, decontamination, divergence, exact_dedup, language, minhash, quality,
                           secret_scan, simhash, token_counts, token_files, toxicity)
from tidewater.llm.staging import ROW_ID, stage
from tidewater.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
SHINGLE_WORDS, MAX_BITS = 3, 2
OVERLAP_WORDS, MIN_OVERLAP_PERCENT = 5, 85
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """A fixed third of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels")
    ranking = quality.train(docs.where(~held_out()), labels)
    return quality.score_quality(docs, ranking).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select(F.col(ROW_ID).alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and list where each document lies in them."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, bpe.read_tokenizer(TOKENIZER),
                                  END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, bpe.read_tokenizer(TOKENIZER), CONTEXT_TOKENS).drop("text")


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    machine = toxicity.train(docs.where(~held_out()), table(spark, data_dir, "labels"), threshold=0.7)
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its coverage and tiles."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: its length in tokens, and digests of ids and text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.read_tokenizer(TOKENIZER)).drop("text")


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    prototypes = language.train(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents, masked; the forest learns from clear cases outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = stage(secret_scan.candidates(docs), "candidates")
    labelled = found.where(~held_out()).withColumn("label", secret_scan.known_label())
    dictionary = secret_scan.frequent_words(docs)
    return secret_scan.masked(secret_scan.find_secrets(found, secret_scan.train(labelled, dictionary), dictionary))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    return exact_dedup.corpus_groups(table(spark, data_dir, "documents")).select(
        F.col(ROW_ID).alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def source_divergences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source diverge from the other sources of its language."""
    return divergence.audit_sources(table(spark, data_dir, "documents"))


def overlapping_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share most of their five-word shingles."""
    groups = minhash.near_duplicate_groups(table(spark, data_dir, "documents"), OVERLAP_WORDS, MIN_OVERLAP_PERCENT)
    return groups.select(F.col(ROW_ID).alias("doc_id"), "n_shingles", "component_id",
                         F.col(ROW_ID).eqNullSafe(F.col("component_id")).alias("kept"))
