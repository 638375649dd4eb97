"""Jobs over sources and storage: files, notices, archive, tables, publishing, maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.jobs.domains import snapshot_sources
from tidewater.plans.domains import source_versions_in_use
from tidewater.plans import maintenance as mt
from tidewater.plans.catalog import register_tables
from tidewater.plans.ingest import archive_raw
from tidewater.plans.publish import accept_all, publish_events, rows_as_json
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir, use_utc
from tidewater.sources.change_files import read_change_files, union_batches
from tidewater.sources.layout import DataLayout, stream_of
from tidewater.sources.notices import missing_notified_files, non_notifications, read_notified_files
from tidewater.sources.records import TRANSPORT_SCHEMA
from tidewater.sources.registry import SourceRegistry
from tidewater.streaming.change_stream import copy_stream

LOCAL_NAMES = {
    "nomis.offenders": "offenders",
    "nomis.offender_bookings": "offender_bookings",
    "nomis.agency_locations": "agency_locations",
    "nomis.agency_internal_locations": "agency_internal_locations",
    "use_of_force.report": "report",
}


def _layout(spark: SparkSession, data_dir: str) -> DataLayout:
    use_utc(spark)
    return DataLayout(spark, data_dir)


def read_change_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_change_files(_layout(spark, data_dir).files())


def union_batches_job(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Landed files read in separate batches (by path hash) and united."""
    files = _layout(spark, data_dir).files()
    parts = [read_change_files(files.where(F.pmod(F.crc32("path"), F.lit(batches)) == i))
             for i in range(batches)]
    return union_batches(parts).select("path", "position", "partition_key", "data")


def read_notified_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the files named by notices; missing files and other messages are written out."""
    layout = _layout(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "notified"))
    missing_notified_files(layout.notices(), layout.files()).where(F.col("kind") == "missing") \
        .write.parquet(f"{store.root}/missing_files")
    non_notifications(layout.notices()).write.parquet(f"{store.root}/not_notifications")
    return read_notified_files(layout.notices(), layout.files())


def missing_notified_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    return missing_notified_files(layout.notices(), layout.files())


def read_change_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream table read as a stream, run to the end, restarted, and read back."""
    use_utc(spark)
    root = run_dir(spark, "stream-copy")
    for _ in range(2):
        query = copy_stream(stream_of(spark, data_dir, "cdc_records", TRANSPORT_SCHEMA),
                            f"{root}/records", f"{root}/checkpoint")
        query.awaitTermination()
    return spark.read.schema(TRANSPORT_SCHEMA).parquet(f"{root}/records")


def load_table_job(spark: SparkSession, data_dir: str, name: str = "nomis.offenders") -> DataFrame:
    """Current contents of a local table by ``schema.table`` (case ignored); empty when absent."""
    layout = _layout(spark, data_dir)
    local = LOCAL_NAMES.get(name.lower())
    snapshot = layout.snapshots.get(local) if local else None
    if snapshot is None:
        return spark.createDataFrame([], "table_missing string")
    return layout.table(snapshot)


def archive_raw_job(spark: SparkSession, data_dir: str, batch_id: str = "batch-0001") -> DataFrame:
    """The stream table archived under a batch id, replayed once, and read back for that id."""
    layout = _layout(spark, data_dir)
    location = f"{run_dir(spark, 'archive')}/raw"
    records = layout.records()
    archive_raw(records, location, batch_id)
    archive_raw(records, location, batch_id)
    # With the id's type left to Spark, "0001" would come back as the number 1.
    schema = StructType([*records.schema.fields, StructField("batch_id", StringType())])
    archived = spark.read.schema(schema).parquet(location).where(F.col("batch_id") == batch_id)
    return archived.select("batch_id", *records.columns)


def append_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "append"))
    reports = layout.table("force_reports")
    store.append("use_of_force/report", reports)
    store.append("use_of_force/report", reports)
    return store.read("use_of_force/report")


def replace_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "replace"))
    store.replace("nomis/locations", layout.table("internal_locations"))
    store.replace("nomis/locations", layout.table("agency_locations"))
    return store.read("nomis/locations")


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records sent in size-limited chunks (to a sender that accepts everything)."""
    return publish_events(_layout(spark, data_dir).records(), accept_all).where("chunk is not null")


def publish_rows_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_as_json(_layout(spark, data_dir).table("force_reports"), "use_of_force.report")


def register_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    registry = SourceRegistry.from_frame(layout.registry_frame())
    sources = snapshot_sources(layout, registry)
    register_tables(spark, sources)
    return register_tables(spark, sources)


def _copy_tables(spark: SparkSession, layout: DataLayout, store: TableStore,
                 names: dict[str, str]) -> None:
    for name, snapshot in names.items():
        store.replace(name, layout.table(snapshot))


def compact_tables_job(spark: SparkSession, data_dir: str, files: int = 0) -> DataFrame:
    """Bookings and reports rewritten into a set number of files (32 for 0)."""
    layout = _layout(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "compact"))
    names = {"offender_bookings": "offender_bookings", "force_reports": "force_reports"}
    _copy_tables(spark, layout, store, names)
    rows = [(name, *mt.compact_table(store, name, files)) for name in names]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, files_after int")


def file_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "manifest"))
    store.replace("nomis/offenders", layout.table("offenders"))
    return mt.file_manifest(store, "nomis/offenders")


def expire_files_job(spark: SparkSession, data_dir: str, retention_hours: float = 0) -> DataFrame:
    """Offenders written, replaced twice, then superseded files past retention removed."""
    layout = _layout(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "expire"))
    for _ in range(3):
        store.replace("nomis/offenders", layout.table("offenders"))
    return mt.expire_files(store, "nomis/offenders", retention_hours)


def table_maintenance_job(spark: SparkSession, data_dir: str, retention_hours: float = 0) -> DataFrame:
    """Sweep: each distinct registered local table compacted to 16 files, then expired."""
    layout = _layout(spark, data_dir)
    registry = SourceRegistry.from_frame(layout.registry_frame())
    store = TableStore(spark, run_dir(spark, "sweep"))
    rows = []
    for entry in registry.local_tables():
        name = f"{entry.local_schema}/{entry.local_table}"
        snapshot = layout.snapshots.get(entry.local_table)
        if snapshot is not None:
            store.replace(name, layout.table(snapshot))
        if not store.exists(name):
            rows.append((entry.local_table, "missing", None, None, None))
            continue
        before, after, files = mt.compact_table(store, name, mt.SWEEP_COMPACT_FILES)
        mt.expire_files(store, name, retention_hours, in_use=source_versions_in_use(store))
        rows.append((entry.local_table, "ok", before, after, files))
    return spark.createDataFrame(
        rows, "local_table string, status string, rows_before bigint, rows_after bigint, files_after int")
