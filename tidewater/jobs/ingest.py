"""Ingest jobs: change batches, landed files and log replays into current-state tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ordering import stream_order
from tidewater.operators import reports as rp
from tidewater.operators.merge import DELETED, live_rows
from tidewater.operators.payload import cast_report
from tidewater.operators.quality import curated_differences
from tidewater.plans.ingest import Ingest, file_records_as_events
from tidewater.plans.state import merge_table
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir, use_utc
from tidewater.sources.change_files import read_change_files
from tidewater.sources.layout import DataLayout
from tidewater.sources.notices import missing_notified_files, non_notifications, read_notified_files
from tidewater.sources.registry import SourceRegistry


# Column types of the structured tables that differ from the declared text.
COLUMN_CASTS = {
    "offenders": {"BIRTH_DATE": "date"},
    "offender_bookings": {"BOOKING_BEGIN_DATE": "timestamp", "BOOKING_END_DATE": "timestamp"},
    "report": {"incident_date": "timestamp"},
}


def make_ingest(spark: SparkSession, data_dir: str, purpose: str,
                with_snapshots: bool = True, root: str | None = None,
                casts: dict[str, dict[str, str]] | None = None) -> tuple[DataLayout, Ingest]:
    """An ingest into a new store, or into the one of an earlier run at ``root``."""
    use_utc(spark)
    layout = DataLayout(spark, data_dir)
    registry = SourceRegistry.from_frame(layout.registry_frame(), casts)
    store = TableStore(spark, root or run_dir(spark, purpose))
    snapshots = layout.snapshot_frames() if with_snapshots else {}
    return layout, Ingest(spark, registry, store, snapshots)


def ingest_stream_batch_job(spark: SparkSession, data_dir: str, batch_id: str = "0") -> DataFrame:
    """The whole stream table as one batch; live keys with their winning version."""
    layout, ingest = make_ingest(spark, data_dir, "ingest-batch")
    ingest.ingest_batch(layout.records(), batch_id)
    return ingest.live_keys()


def landed_file_records(layout: DataLayout) -> tuple[DataFrame, DataFrame]:
    """(records of the notified files shaped as stream records, decode errors)."""
    docs = read_notified_files(layout.notices(), layout.files())
    return file_records_as_events(docs.where(F.col("error").isNull())), docs.where(
        F.col("error").isNotNull())


def ingest_landed_files_job(spark: SparkSession, data_dir: str, batch_id: str = "files-0") -> DataFrame:
    """Files named by bucket notices applied to the current-state tables."""
    layout, ingest = make_ingest(spark, data_dir, "ingest-files")
    records, errors = landed_file_records(layout)
    root = ingest.store.root
    errors.write.mode("overwrite").parquet(f"{root}/file_rejects/batch_id={batch_id}")
    missing_notified_files(layout.notices(), layout.files()).write.mode("overwrite").parquet(
        f"{root}/missing_files/batch_id={batch_id}")
    non_notifications(layout.notices()).write.mode("overwrite").parquet(
        f"{root}/not_notifications/batch_id={batch_id}")
    ingest.ingest_batch(records, batch_id)
    return ingest.live_keys()


def apply_structured_job(spark: SparkSession, data_dir: str, batch_id: str = "0") -> DataFrame:
    """Each local table with events merged from the stream table; one status row each.

    Upstream tables without a registry entry are reported in the store.
    """
    layout, ingest = make_ingest(spark, data_dir, "structured")
    decoded = ingest.decode(layout.records())
    ingest.report_unregistered(decoded, batch_id)
    keyed, winners = ingest.winners(decoded)
    return ingest.apply(winners, keyed)


def apply_curated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated tables built from the same cast change sets (identity transform)."""
    layout, ingest = make_ingest(spark, data_dir, "curated")
    keyed, winners = ingest.winners(ingest.decode(layout.records()))
    return ingest.apply(winners, keyed, curated=True)


def rebuild_from_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tables rebuilt from an empty start by replaying stream records and landed files."""
    layout, ingest = make_ingest(spark, data_dir, "rebuild", with_snapshots=False)
    files = read_change_files(layout.files()).where(F.col("error").isNull())
    log = (layout.records().select("partition_key", "sequence_number", "approximate_arrival_timestamp",
                                   "data", "stream_name")
           .withColumn("path", F.lit(None).cast("string"))
           .withColumn("position", F.lit(None).cast("int"))
           .withColumn("event_order", stream_order("sequence_number"))
           .unionByName(file_records_as_events(files)))
    ingest.ingest_batch(log, "rebuild")
    return ingest.live_keys()


def publish_incident_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aged-incident and banded views written as tables and registered under SQL names."""
    from tidewater.plans.catalog import register_view

    use_utc(spark)
    layout = DataLayout(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "incident-views"))
    aged = rp.aged_incidents_from_sources(
        layout.table("force_reports"), layout.table("offender_bookings"),
        layout.table("offenders"), layout.table("agency_locations"))
    aged_path = store.replace("reporting/aged_incident", aged)
    banded = rp.banded(store.read_path(aged_path))
    banded_path = store.replace("reporting/aged_incident_binned", banded)
    register_view(spark, "reporting.aged_incident", aged_path)
    register_view(spark, "reporting.aged_incident_binned", banded_path)
    return spark.table("reporting.aged_incident_binned")


def republished_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What consumers find on the outbound stream after two batches: every applied event once."""
    layout, ingest = make_ingest(spark, data_dir, "republish")
    ingest.ingest_batch(layout.records(), "1")
    ingest.ingest_batch(layout.table("cdc_next_records"), "2")
    return ingest.sent_records().select("sequence_number", "partition_key", "data",
                                        F.col("batch_id").cast("int").alias("batch"))


def cast_structured_tables_job(spark: SparkSession, data_dir: str,
                               casts: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Structured tables written with their configured column types, and what each cast keeps and loses."""
    casts = casts or COLUMN_CASTS
    layout, ingest = make_ingest(spark, data_dir, "cast", casts=casts)
    keyed, winners = ingest.winners(ingest.decode(layout.records()))
    ingest.apply(winners, keyed)
    result = spark.createDataFrame([], "local_table string, column_name string, live_rows bigint, filled bigint, "
                                       "unreadable bigint, earliest timestamp, latest timestamp")
    for local_table, types in casts.items():
        uncast = merge_table(replace(ingest.registry.entry(local_table), casts={}),
                             layout.snapshot(local_table), winners)
        result = result.unionByName(cast_report(live_rows(uncast), types).withColumn(
            "local_table", F.lit(local_table)))
    return result


def tidy_reports(reports: DataFrame) -> DataFrame:
    """Establishment codes without spaces around them and in upper case; undated reports hidden.

    Hidden rows are marked like deleted ones and keep their version, so an
    older event cannot bring them back.
    """
    return reports.withColumns({
        "agency_id": F.upper(F.trim("agency_id")),
        DELETED: F.col(DELETED) | F.col("incident_date").isNull()})


def curated_structured_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which a curated table differs from its structured table, with reports tidied."""
    layout, ingest = make_ingest(spark, data_dir, "curated-diff")
    ingest.curated_transforms["report"] = tidy_reports
    keyed, winners = ingest.winners(ingest.decode(layout.records()))
    ingest.apply_all(winners, keyed)
    result = spark.createDataFrame([], "local_table string, key string, difference string, columns array<string>")
    for entry in ingest.registry.local_tables():
        structured = ingest.current(entry)
        if structured is not None:
            found = curated_differences(structured, ingest.current(entry, curated=True), entry.key_column)
            result = result.unionByName(found.withColumn("local_table", F.lit(entry.local_table)))
    return result


def apply_small_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next batch of changes does to each current-state table, writing only the rows it changes."""
    layout, ingest = make_ingest(spark, data_dir, "small-batch")
    for records in (layout.records(), layout.table("cdc_next_records")):
        ingest.create_missing()
        before = ingest.table_paths(curated=False)
        keyed, winners = ingest.winners(ingest.decode(records))
        ingest.apply(winners, keyed)
    rows = []
    for entry in ingest.registry.local_tables():
        stats = ingest.merge_stats(entry, since=before[entry.qualified_local.lower()])
        rows.append((entry.local_schema, entry.local_table, stats["inserted"], stats["updated"], stats["deleted"],
                     stats["live"]))
    return spark.createDataFrame(rows, "local_schema string, local_table string, inserted bigint, updated bigint, "
                                       "deleted bigint, live_rows bigint")
