"""Jobs that compute current-state tables from snapshots and the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.dates import parse_instant
from tidewater.operators import merge as mg
from tidewater.operators import reports as rp
from tidewater.operators.changes import keyed_changes, newest_per_key
from tidewater.operators.envelope import decode
from tidewater.operators.history import daily_counts, in_force, value_periods
from tidewater.operators.payload import infer_payload_schema
from tidewater.plans.state import conform, current_state, live_state
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir, use_utc
from tidewater.sources.layout import DataLayout
from tidewater.sources.registry import SourceRegistry


def _setup(spark: SparkSession, data_dir: str) -> tuple[DataLayout, SourceRegistry]:
    use_utc(spark)
    layout = DataLayout(spark, data_dir)
    return layout, SourceRegistry.from_frame(layout.registry_frame())


def _table_changes(layout: DataLayout, registry: SourceRegistry, local_table: str):
    keyed = keyed_changes(decode(layout.records()), registry)
    return keyed.where(registry.entry(local_table).owns()), registry.entry(local_table)


def incidents_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per age band, starting from raw change records.

    Snapshots plus every change record give the current report, booking,
    person and establishment tables; the aged-incident view over them is
    counted per band.
    """
    layout, registry = _setup(spark, data_dir)
    needed = {
        "report": ["id", "booking_id", "agency_id", "incident_date", "offender_no"],
        "offender_bookings": ["OFFENDER_BOOK_ID", "OFFENDER_ID", "LIVING_UNIT_ID"],
        "offenders": ["OFFENDER_ID", "BIRTH_DATE", "FIRST_NAME", "LAST_NAME", "OFFENDER_ID_DISPLAY"],
        "agency_locations": ["AGY_LOC_ID", "DESCRIPTION"],
    }
    state = live_state(current_state(layout.records(), registry, layout.snapshot_frames(),
                                     tables=needed))
    aged = rp.aged_incidents_from_sources(
        state["report"], state["offender_bookings"], state["offenders"], state["agency_locations"])
    return rp.band_histogram(aged)


def merge_changes_job(spark: SparkSession, data_dir: str,
                      local_table: str = "offender_bookings") -> DataFrame:
    """Bookings after applying their change events, newest change per key winning.

    The merged table is stored with each key's version and delete marker, so
    that a later replay cannot overwrite newer data; its live rows are returned.
    """
    layout, registry = _setup(spark, data_dir)
    keyed, entry = _table_changes(layout, registry, local_table)
    target = conform(layout.snapshot(local_table), entry.schema)
    merged = mg.merge_versioned(target, newest_per_key(keyed), entry.schema, entry.key_column)
    store = TableStore(spark, run_dir(spark, "merge"))
    store.replace(entry.qualified_local, merged)
    return store.read_live(entry.qualified_local)


def merge_per_operation_job(spark: SparkSession, data_dir: str,
                            local_table: str = "offender_bookings") -> DataFrame:
    """Bookings merged at per-operation grain (inserts on existing keys ignored,
    deletes of absent keys inserted)."""
    layout, registry = _setup(spark, data_dir)
    keyed, entry = _table_changes(layout, registry, local_table)
    target = conform(layout.snapshot(local_table), entry.schema)
    return mg.merge_per_operation(target, keyed, entry.schema, entry.key_column)


def bootstrap_table_job(spark: SparkSession, data_dir: str, local_table: str = "statement") -> DataFrame:
    """A table created from its first change batch (statements have no snapshot).

    A batch without events for the table creates none, and gives no rows.
    """
    layout, registry = _setup(spark, data_dir)
    keyed, entry = _table_changes(layout, registry, local_table)
    if keyed.isEmpty():
        return spark.createDataFrame([], entry.schema)
    store = TableStore(spark, run_dir(spark, "bootstrap"))
    first = mg.bootstrap_table(keyed, entry.schema, entry.key_column)
    return store.read_path(store.replace(entry.qualified_local, first))


def merge_evolving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports merged with change payloads whose fields differ from the table's columns."""
    layout, registry = _setup(spark, data_dir)
    keyed = keyed_changes(decode(layout.records()), registry)
    events = keyed.where(F.lower(F.col("local_table")) == "report")
    change_schema = infer_payload_schema(events)
    return mg.merge_evolving(layout.table("force_reports"), events, change_schema, "id")


def delete_by_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings without the keys of every booking delete event."""
    layout, registry = _setup(spark, data_dir)
    keyed = keyed_changes(decode(layout.records()), registry, keep_null_keys=True)
    doomed = keyed.where((F.col("local_table") == "offender_bookings")
                         & (F.col("operation") == "delete"))
    return mg.delete_by_keys(layout.table("offender_bookings"), doomed, "OFFENDER_BOOK_ID")


def statement_completion_job(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
                             ) -> DataFrame:
    """Statements submitted, outstanding and overdue per report, after the change feed is applied."""
    layout, registry = _setup(spark, data_dir)
    needed = {"report": ["id", "agency_id"],
              "statement": ["id", "report_id", "statement_status", "overdue_date"]}
    state = live_state(current_state(layout.records(), registry, layout.snapshot_frames(), tables=needed))
    return rp.statement_completion(state["report"], state["statement"], as_of)


def _booking_periods(layout: DataLayout, registry: SourceRegistry, columns: list[str]) -> DataFrame:
    """Periods of each booking's columns, from its snapshot row and all its change events.

    Events without a readable time have no place in the history.
    """
    keyed, entry = _table_changes(layout, registry, "offender_bookings")
    schema = StructType([entry.schema[c] for c in (entry.key_column, *columns)])
    snapshot = mg.with_versions(conform(layout.snapshot("offender_bookings"), schema))
    events = mg.winners_as_rows(keyed.where(F.col("event_time").isNotNull()), schema, entry.key_column)
    return value_periods(snapshot.unionByName(events.drop("key")), entry.key_column, columns)


def booking_location_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each booking was held and when."""
    return _booking_periods(*_setup(spark, data_dir), ["AGY_LOC_ID", "LIVING_UNIT_ID"])


def incident_living_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the person lived when each use-of-force incident happened, whatever moves came later."""
    layout, registry = _setup(spark, data_dir)
    place = ["AGY_LOC_ID", "LIVING_UNIT_ID"]
    incidents = layout.table("force_reports").select(
        "id", F.col("booking_id").alias("OFFENDER_BOOK_ID"), parse_instant("incident_date").alias("incident_date"))
    found = in_force(incidents, "OFFENDER_BOOK_ID", "incident_date", _booking_periods(layout, registry, place), place)
    units = layout.table("internal_locations").select(
        F.col("INTERNAL_LOCATION_ID").alias("LIVING_UNIT_ID"), F.col("DESCRIPTION").alias("living_unit"))
    return found.join(units, "LIVING_UNIT_ID", "left").select(
        "id", F.col("OFFENDER_BOOK_ID").alias("booking_id"), "incident_date",
        F.col("AGY_LOC_ID").alias("establishment_id"), F.col("LIVING_UNIT_ID").alias("living_unit_id"), "living_unit")


def daily_population_job(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2026, 1, 5),
                         last_day: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Active bookings held at each establishment at the end of each day, with arrivals and departures."""
    periods = _booking_periods(*_setup(spark, data_dir), ["AGY_LOC_ID", "ACTIVE_FLAG"])
    active = periods.where("ACTIVE_FLAG = 'Y'")
    return daily_counts(active, "OFFENDER_BOOK_ID", "AGY_LOC_ID", first_day, last_day).select(
        "day", F.col("AGY_LOC_ID").alias("establishment_id"), "held", "arrived", "departed")
