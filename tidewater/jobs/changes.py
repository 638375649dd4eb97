"""Jobs over the raw change feed: decoding, keyed change sets and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators import changes as ch
from tidewater.operators import drift
from tidewater.operators.envelope import (
    decode,
    decode_envelope,
    encode_envelope,
    reject_undecodable,
    select_changes,
)
from tidewater.operators.payload import apply_casts, infer_payload, parse_payload
from tidewater.plans.ingest import Ingest
from tidewater.plans.onboarding import events_of_table, onboard_source, payload_columns, stored_registry
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir, use_utc
from tidewater.sources.layout import DataLayout
from tidewater.sources.registry import SourceRegistry, resolve_sources


def _setup(spark: SparkSession, data_dir: str) -> tuple[DataLayout, SourceRegistry]:
    use_utc(spark)
    layout = DataLayout(spark, data_dir)
    return layout, SourceRegistry.from_frame(layout.registry_frame())


def _keyed(spark: SparkSession, data_dir: str, keep_null_keys: bool = False):
    layout, registry = _setup(spark, data_dir)
    return ch.keyed_changes(decode(layout.records()), registry,
                            keep_null_keys=keep_null_keys), registry


def decode_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata fields and payload of every stream record."""
    layout, _ = _setup(spark, data_dir)
    return decode_envelope(layout.records())


def select_changes_job(spark: SparkSession, data_dir: str, schema: str = "OMS_OWNER",
                       table: str = "OFFENDERS") -> DataFrame:
    """Data events of one upstream table."""
    layout, _ = _setup(spark, data_dir)
    return select_changes(decode_envelope(layout.records()), schema, table).select(
        "sequence_number", "event_time", "operation", "payload")


def parse_payload_job(spark: SparkSession, data_dir: str, source: str = "public.report") -> DataFrame:
    """Report changes flattened into the report's declared columns."""
    layout, registry = _setup(spark, data_dir)
    schema_name, table_name = source.split(".", 1)
    entry = next(e for e in registry.entries if e.source_name == source.lower())
    events = decode(layout.records()).where(
        (F.col("record_type") == "data") & (F.col("schema_name") == schema_name)
        & (F.col("table_name") == table_name))
    return parse_payload(events, entry.schema, keep=("sequence_number",))


def infer_payload_job(spark: SparkSession, data_dir: str, table: str = "OFFENDER_ALERTS") -> DataFrame:
    """Payloads of a table with no declared schema (any schema), columns inferred from all rows."""
    layout, _ = _setup(spark, data_dir)
    events = decode(layout.records()).where(
        (F.col("record_type") == "data") & (F.col("table_name") == table))
    return infer_payload(events)


def apply_casts_job(spark: SparkSession, data_dir: str, casts: dict | None = None) -> DataFrame:
    """Offender rows with birth date, age and creation time cast to typed columns."""
    layout, _ = _setup(spark, data_dir)
    casts = casts or {"BIRTH_DATE": "date", "AGE": "int", "CREATE_DATETIME": "timestamp"}
    return apply_casts(layout.table("offenders"), casts)


def encode_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound records rebuilt from the decoded stream."""
    layout, _ = _setup(spark, data_dir)
    return encode_envelope(decode(layout.records()))


def resolve_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data or control event with its local table and key column."""
    layout, registry = _setup(spark, data_dir)
    events = decode(layout.records()).where(F.col("record_type").isin("data", "control"))
    return resolve_sources(events, registry).select(
        "sequence_number", "schema_name", "table_name", "local_schema", "local_table", "key_column")


def changed_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout, _ = _setup(spark, data_dir)
    return ch.changed_tables(decode(layout.records()))


def latest_change_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed, _ = _keyed(spark, data_dir)
    return ch.latest_change_per_key(keyed)


def dedupe_per_operation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed, _ = _keyed(spark, data_dir)
    return ch.dedupe_per_operation(keyed)


def order_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed, _ = _keyed(spark, data_dir)
    return ch.order_changes(keyed)


def late_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed, _ = _keyed(spark, data_dir)
    return ch.late_changes(keyed)


def invalid_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed, registry = _keyed(spark, data_dir, keep_null_keys=True)
    return drift.invalid_changes(keyed, registry)


def undeclared_payload_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed, registry = _keyed(spark, data_dir, keep_null_keys=True)
    return drift.undeclared_payload_fields(keyed, registry)


def unregistered_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout, registry = _setup(spark, data_dir)
    return ch.unregistered_sources(decode(layout.records()), registry)


def change_volume_by_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout, registry = _setup(spark, data_dir)
    return ch.change_volume_by_table(decode(layout.records()), registry)


def reject_undecodable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout, _ = _setup(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "rejects"))
    return store.read_path(store.replace("rejects", reject_undecodable(layout.records())))


def late_change_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late events per local table and arrival day: the trend of the feed's health."""
    keyed, _ = _keyed(spark, data_dir)
    return ch.late_change_rate(keyed)


def onboard_source_job(spark: SparkSession, data_dir: str, table: str = "OFFENDER_ALERTS",
                       key_column: str = "ALERT_ID", local_schema: str = "nomis") -> DataFrame:
    """A current-state table for an upstream table that was sending before it was registered.

    The table starts from the events of the first batch.  The second one is
    applied by an ingest that knows the table from the stored registry alone.
    """
    layout, _ = _setup(spark, data_dir)
    events = events_of_table(decode(layout.records()), table)
    later = events_of_table(decode(layout.table("cdc_next_records")), table)
    schema = payload_columns(events.unionByName(later), key_column)
    store = TableStore(spark, run_dir(spark, "onboard"))
    entry = onboard_source(store, layout.registry_frame(), events.unionByName(later).select("schema_name").distinct(),
                           table, local_schema, key_column, schema)
    if entry is None:
        return spark.createDataFrame([], schema)
    for batch in (events, later):
        ingest = Ingest(spark, stored_registry(store), store)
        keyed, winners = ingest.winners(batch)
        ingest.apply(winners, keyed)
    rows = ingest.current(entry)
    return spark.createDataFrame([], schema) if rows is None else rows
