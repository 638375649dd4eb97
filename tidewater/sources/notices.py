"""Object-created notices: which landed files to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.change_files import read_change_files

NOTICE_SCHEMA = (
    "Records array<struct<s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>"
)


def notice_records(notices: DataFrame) -> DataFrame:
    """One row per notification record: message_id, received_at, path.

    The path is ``s3://bucket/key`` with the key URL-decoded ('+' and %20 are
    spaces).  Messages that are not JSON or carry no Records give no rows.
    """
    parsed = notices.select(
        "message_id", "received_at",
        F.from_json("body", NOTICE_SCHEMA).alias("n"))
    records = parsed.select("message_id", "received_at", F.explode("n.Records").alias("r"))
    bucket = F.col("r.s3.bucket.name")
    key = F.try_url_decode(F.col("r.s3.object.key"))
    return (records
            .where(bucket.isNotNull() & key.isNotNull())
            .select("message_id", "received_at",
                    F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("path")))


def non_notifications(notices: DataFrame) -> DataFrame:
    """Messages that are not object notifications (not JSON, or no Records)."""
    parsed = notices.withColumn("n", F.from_json("body", NOTICE_SCHEMA))
    return parsed.where(F.col("n").isNull() | F.col("n.Records").isNull()).drop("n")


def named_paths(notices: DataFrame) -> DataFrame:
    """Distinct named paths with the earliest notice naming each."""
    return (notice_records(notices).groupBy("path")
            .agg(F.min("received_at").alias("first_notice")))


def read_notified_files(notices: DataFrame, files: DataFrame) -> DataFrame:
    """Change-file records of exactly the landed files the notices name, each once."""
    wanted = named_paths(notices).select("path")
    return read_change_files(files.join(wanted, "path", "left_semi"))


def missing_notified_files(notices: DataFrame, files: DataFrame) -> DataFrame:
    """Named paths with no landed file ('missing'), and landed files never named."""
    named = named_paths(notices)
    landed = files.select("path")
    missing = (named.join(landed, "path", "left_anti")
               .select("path", F.lit("missing").alias("kind"), "first_notice"))
    unannounced = (landed.join(named.select("path"), "path", "left_anti")
                   .select("path", F.lit("unannounced").alias("kind"),
                           F.lit(None).cast("timestamp").alias("first_notice")))
    return missing.unionByName(unannounced)
