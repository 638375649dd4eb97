"""Exact de-duplication of texts against a persistent index of digests.

The index is a table bucketed by digest.  A new batch is reduced to one row per
digest and compared with the index by a sort-merge anti join that never
shuffles the index; digests not seen before are appended.  Everything runs in
DataFrame functions.

Texts are equal when identical after lower-casing A-Z; null counts as empty.
Of equal texts in a batch the row with the largest id stays, unless the index
already holds the text: then the row that was kept before stays the only one.
Rows without an id come last, and one of them stays if no row with an id has
the text.  Running a batch again gives the same result, for rows without an id
if the batch has the same name again.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import ROW_HASH, ROW_ID, pick_rows, row_key, stage
from tidewater.session import run_dir


ROWS_PER_BUCKET = 1_000_000


def open_index(spark: SparkSession, path: str, expected_rows: int = 0) -> str:
    """Name the index stored at a path in this session's catalog; an absent one starts empty.

    A new index gets a bucket for every million texts expected over its life.
    """
    name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    buckets = min(8 + expected_rows // ROWS_PER_BUCKET, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
        LOCATION '{path}'""")
    return name


def new_index(spark: SparkSession, expected_rows: int = 0) -> str:
    """An empty index in the cluster's shared folder."""
    return open_index(spark, run_dir(spark, "digest-index"), expected_rows)


def digest(text: str):
    """SHA-256 of the normalised text, as hex digits."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def duplicate_groups(docs: DataFrame, index: str, doc_id: str = "doc_id", text: str = "text",
                     batch: str | None = None) -> DataFrame:
    """Every row's key columns, ``digest``, ``keep_id``, ``group_size`` and ``kept``; new digests join the index.

    ``group_size`` counts the batch's rows with that text.  ``kept`` marks the
    row that stays; rows that share both its text and its id are all marked.
    """
    spark, batch = docs.sparkSession, batch or uuid.uuid4().hex
    rows = stage(docs.select(*row_key(doc_id, text), F.unhex(digest(text)).alias("digest")), "digests")
    texts = stage(rows.groupBy("digest").agg(F.max(ROW_ID).alias("newest"),
                                             F.count("*").alias("group_size")), "batch")
    seen = spark.table(index)
    fresh = texts.join(seen.hint("merge"), "digest", "left_anti").select(
        "digest", F.col("newest").alias("keep_id"), "group_size", F.lit(batch).alias("batch"), F.lit(True).alias("fresh"))
    known = texts.join(seen.hint("merge"), "digest").select(
        "digest", "keep_id", "group_size", "batch", F.lit(False).alias("fresh"))
    decided = stage(fresh.union(known), "decided")
    decided.where("fresh").select("digest", "keep_id", "batch").repartition("digest").write.insertInto(index)
    stays = F.col(ROW_ID).eqNullSafe(F.col("keep_id")) & (F.col(ROW_ID).isNotNull() | (F.col("batch") == batch))
    return rows.join(decided, "digest").withColumn("kept", stays).drop("batch", "fresh")


def corpus_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = 2) -> DataFrame:
    """The groups of a whole corpus (see :func:`duplicate_groups`), taken into a new index batch by batch.

    Batches go from the largest ids to the smallest, and rows without an id
    come last, so the row that the index keeps is the one with the largest id.
    Only one batch is sorted and shuffled at a time.  ``group_size`` counts the
    whole corpus.
    """
    index = new_index(docs.sparkSession, docs.count())
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    bounds = docs.agg(F.percentile_approx(doc_id, F.lit(shares).cast("array<double>"))).first()[0] or []
    parts, above = [], F.lit(False)
    for bound in dict.fromkeys(bounds):
        reached = F.coalesce(F.col(doc_id) >= bound, F.lit(False))
        parts.append(docs.where(reached & ~above))
        above = reached
    parts.append(docs.where(~above))
    groups = reduce(DataFrame.unionAll, [duplicate_groups(part, index, doc_id, text) for part in parts])
    groups = stage(groups.withColumnRenamed("group_size", "batch_size"), "groups")
    sizes = groups.groupBy("digest").agg(F.count("*").alias("group_size"))
    return groups.drop("batch_size").join(sizes, "digest")


def keep_first(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that their groups keep; all columns stay as they are.

    Of rows that share both the text and the largest id, one stays.
    """
    kept = (groups.where("kept").groupBy("digest", ROW_ID, ROW_HASH).agg(F.count("*").alias("copies"))
            .groupBy("digest").agg(F.min(F.struct(ROW_ID, ROW_HASH, "copies")).alias("first"))
            .select("first.*"))
    return pick_rows(docs, stage(kept, "kept"), doc_id, text)


def drop_duplicates(docs: DataFrame, index: str, doc_id: str = "doc_id", text: str = "text",
                    batch: str | None = None) -> DataFrame:
    """Keep one row of each text that the index does not hold from another row."""
    return keep_first(docs, duplicate_groups(docs, index, doc_id, text, batch), doc_id, text)
