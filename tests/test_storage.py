"""Table storage, maintenance and streaming restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.jobs.changes import reject_undecodable_job
from tidewater.jobs.ingest import ingest_stream_batch_job
from tidewater.jobs.state import bootstrap_table_job, merge_changes_job
from tidewater.jobs.tables import archive_raw_job, read_change_stream_job
from tidewater.operators.merge import DELETED
from tidewater.plans import maintenance as mt
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir


def test_replace_is_atomic_and_old_version_stays_readable(spark):
    store = TableStore(spark, run_dir(spark, "test-store"))
    store.replace("t", spark.range(5).withColumnRenamed("id", "a"))
    path = store.current_path("t")
    try:
        store.replace("t", spark.range(3).select((F.col("id") / 0).cast("int").alias("b")).where(
            F.assert_true(F.lit(False)).isNull()))
    except Exception:
        pass
    assert store.current_path("t") == path and store.read("t").count() == 5
    store.replace("t", spark.range(2).withColumnRenamed("id", "b"))
    assert store.read("t").columns == ["b"] and store.read("t").count() == 2
    store.append("u", spark.range(2))
    store.append("u", spark.range(2))
    assert store.read("u").count() == 4


def test_compaction_and_expiry_keep_rows(spark):
    store = TableStore(spark, run_dir(spark, "test-maint"))
    frame = spark.range(100).withColumn("v", F.col("id") * 2)
    for _ in range(3):
        store.replace("t", frame)
    before, after, files = mt.compact_table(store, "t", 7)
    assert (before, after, files) == (100, 100, 7)
    live = {r["path"] for r in mt.file_manifest(store, "t").collect()}
    removed = {r["path"] for r in mt.expire_files(store, "t", 0).collect()}
    assert removed and not (removed & live)
    assert sorted(map(tuple, store.read("t").collect())) == sorted(map(tuple, frame.collect()))
    assert mt.expire_files(store, "t", 0).count() == 0
    _, _, few = mt.compact_table(store, "t", 0)
    assert few == 32
    store.replace("small", spark.range(40))
    assert mt.compact_table(store, "small", 32) == (40, 40, 32)


def test_archive_replay_and_stream_copy_are_exact(spark):
    folder = data_dir("sf0.001")
    records = spark.read.parquet(os.path.join(folder, "cdc_records.parquet"))
    assert archive_raw_job(spark, folder).count() == records.count()
    copied = read_change_stream_job(spark, folder)
    assert sorted(map(repr, copied.collect())) == sorted(map(repr, records.collect()))


def test_live_rows_are_counted_as_they_are_written(spark):
    rows = spark.range(100).withColumn(DELETED, F.col("id") % 4 == 0)
    store = TableStore(spark, run_dir(spark, "counted"))
    read_again = []
    store.read_path = read_again.append
    counts = [store.replace_counted("t", frame) for frame in (rows, rows.drop(DELETED), rows.where("false"))]
    assert [live for _, live in counts] == [75, 100, 0]
    assert [store.stats(path)["live"] for path, _ in counts] == [75, 100, 0]
    assert not read_again


def test_archive_ids_stay_text(spark):
    rows = archive_raw_job(spark, data_dir("sf0.001"), "0001").select("batch_id").distinct().collect()
    assert [r.batch_id for r in rows] == ["0001"]


def test_jobs_store_what_they_return(spark):
    folder = data_dir("sf0.001")
    assert merge_changes_job(spark, folder).inputFiles()
    assert reject_undecodable_job(spark, folder).inputFiles()
    assert bootstrap_table_job(spark, folder).inputFiles()
