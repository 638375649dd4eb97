"""Domain jobs: definitions, catalog, checks and refreshes over the local tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.operators.changes import keyed_changes
from tidewater.operators.envelope import decode
from tidewater.plans import domains as dm
from tidewater.plans.catalog import register_view
from tidewater.plans.ingest import Ingest
from tidewater.plans.publish import chunk_records
from tidewater.plans.state import batch_winners, merge_table
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir, use_utc
from tidewater.sources.definitions import from_table, read_definitions
from tidewater.sources.layout import DataLayout
from tidewater.sources.registry import SourceRegistry


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return from_table(DataLayout(spark, data_dir).domain_files())


def snapshot_sources(layout: DataLayout, registry: SourceRegistry) -> dict[str, str]:
    """``schema.table`` -> snapshot folder for every registered local table with a snapshot."""
    out = {}
    for entry in registry.local_tables():
        if entry.local_table in layout.snapshots:
            out[entry.qualified_local.lower()] = layout.path(layout.snapshots[entry.local_table])
    return out


def source_keys(registry: SourceRegistry) -> dict[str, str]:
    """``schema.table`` -> key column of every registered local table."""
    return {entry.qualified_local.lower(): entry.key_column for entry in registry.local_tables()}


def _runner(spark: SparkSession, data_dir: str, purpose: str):
    use_utc(spark)
    layout = DataLayout(spark, data_dir)
    registry = SourceRegistry.from_frame(layout.registry_frame())
    store = TableStore(spark, run_dir(spark, purpose))
    return layout, registry, dm.DomainRunner(spark, store, snapshot_sources(layout, registry),
                                             source_keys(registry))


def read_definitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_definitions(_files(spark, data_dir))


def validate_definitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.validate_definitions(_files(spark, data_dir))


def build_domain_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog, written as a table (replaced on rebuild) and read back."""
    files = _files(spark, data_dir)
    store = TableStore(spark, run_dir(spark, "catalog"))
    store.replace("catalog", dm.build_catalog(files))
    store.replace("catalog_unparseable", dm.unparseable_files(files))
    return store.read("catalog")


def find_domains_job(spark: SparkSession, data_dir: str,
                     source: str = "nomis.offender_bookings") -> DataFrame:
    return dm.find_domains(_files(spark, data_dir), source)


def _table(files: DataFrame, name: str) -> dm.DomainTable:
    return next(t for t in dm.domain_tables(files) if t.name == name)


def sql_transform_job(spark: SparkSession, data_dir: str, table: str = "demographics") -> DataFrame:
    """A definition's SQL run over the local tables bound as ``schema.table``."""
    layout, registry, runner = _runner(spark, data_dir, "sql-transform")
    return runner.transform(_table(from_table(layout.domain_files()), table))


def _checked_input(spark: SparkSession, data_dir: str, table: str = "active_booking"):
    layout, registry, runner = _runner(spark, data_dir, "quality")
    t = _table(from_table(layout.domain_files()), table)
    return runner, t, runner.transform(t)


def quarantine_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active bookings failing a check, each with its first failed rule; written by rule."""
    runner, table, rows = _checked_input(spark, data_dir)
    rejects = quality.quarantine_violations(rows, list(table.rules))
    runner.store.replace(table.quarantine_name, rejects, partition_by=[quality.RULE_COLUMN])
    return runner.store.read(table.quarantine_name).select(quality.RULE_COLUMN, *rows.columns)


def subtract_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    runner, table, rows = _checked_input(spark, data_dir)
    return quality.subtract_violations(rows, list(table.rules))


def apply_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    runner, table, rows = _checked_input(spark, data_dir)
    clean = quality.subtract_violations(rows, list(table.rules))
    return quality.apply_mapping(spark, clean, table.mapping)


def refresh_domain_job(spark: SparkSession, data_dir: str, domain: str = "incident") -> DataFrame:
    """Every table of every valid definition named ``domain``, fully rebuilt."""
    layout, registry, runner = _runner(spark, data_dir, "refresh")
    tables = [t for t in dm.domain_tables(from_table(layout.domain_files())) if t.domain == domain]
    return runner.status_frame([runner.refresh(t) for t in tables])


def refresh_domain_for_source_job(spark: SparkSession, data_dir: str,
                                  source: str = "nomis.offender_bookings") -> DataFrame:
    """Only the domain tables reading ``source``, fully rebuilt."""
    layout, registry, runner = _runner(spark, data_dir, "refresh-source")
    tables = [t for t in dm.domain_tables(from_table(layout.domain_files())) if t.reads(source)]
    return runner.status_frame([runner.refresh(t) for t in tables])


def _incremental(spark: SparkSession, data_dir: str, table_name: str, locals_: list[str],
                 purpose: str) -> DataFrame:
    """One domain table built from the snapshots, then updated after merges into its sources."""
    layout, registry, runner = _runner(spark, data_dir, purpose)
    table = _table(from_table(layout.domain_files()), table_name)
    runner.refresh(table)
    winners = batch_winners(keyed_changes(decode(layout.records()), registry)
                            .where(F.col("local_table").isin(*locals_)))
    for local in locals_:
        entry = registry.entry(local)
        name = entry.qualified_local.lower()
        runner.sources[name] = runner.store.replace(
            f"structured/{name}", merge_table(entry, layout.snapshot(local), winners))
    if runner.update(table)[2] != "ok":
        raise RuntimeError(f"incremental refresh of {table_name} failed")
    return runner.store.read(table.store_name)


def refresh_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments updated from agency location changes alone."""
    return _incremental(spark, data_dir, "establishment", ["agency_locations"], "incremental")


def refresh_incremental_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics updated from booking and person changes against the other side in full."""
    return _incremental(spark, data_dir, "demographics", ["offender_bookings", "offenders"],
                        "incremental-join")


def domain_runner(layout: DataLayout, ingest: Ingest) -> dm.DomainRunner:
    """A runner over the tables as ingested so far; those without events are the snapshots."""
    sources = {**snapshot_sources(layout, ingest.registry), **ingest.table_paths()}
    return dm.DomainRunner(ingest.spark, ingest.store, sources, source_keys(ingest.registry))


def propagate(ingest: Ingest, runner: dm.DomainRunner, tables: list[dm.DomainTable],
              records: DataFrame) -> None:
    """Apply a batch to the local tables and update every domain table that reads one of them.

    Nothing is kept between calls but what is stored, so a batch that was
    stopped at any step can be run again, also by another process.
    """
    for table in tables:
        if runner.built(table) is None and all(s in runner.sources for s in table.source_names):
            runner.refresh(table)
    keyed, winners = ingest.winners(ingest.decode(records))
    ingest.apply_all(winners, keyed, raise_on_failure=False)
    changed = ingest.table_paths()
    runner.sources.update(changed)
    for table in tables:
        if any(table.reads(s) for s in changed):
            runner.update(table)


def propagated(ingest: Ingest, runner: dm.DomainRunner, tables: list[dm.DomainTable]) -> DataFrame:
    """Status of each domain table that reads a local table with events."""
    changed = ingest.table_paths()
    return runner.status_frame([runner.status(t) for t in tables if any(t.reads(s) for s in changed)])


def propagate_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependent domain tables updated incrementally after the stream table as one batch."""
    from tidewater.jobs.ingest import make_ingest

    layout, ingest = make_ingest(spark, data_dir, "propagate")
    runner = domain_runner(layout, ingest)
    tables = dm.domain_tables(from_table(layout.domain_files()))
    propagate(ingest, runner, tables, layout.records())
    return propagated(ingest, runner, tables)


def run_query_job(spark: SparkSession, data_dir: str, name_or_sql: str = "incidents_per_establishment",
                  args: dict | None = None) -> DataFrame:
    """A named, ad hoc or parameterized SQL query over the published tables."""
    from tidewater.plans.queries import run_query

    use_utc(spark)
    layout = DataLayout(spark, data_dir)
    registry = SourceRegistry.from_frame(layout.registry_frame())
    for name, path in snapshot_sources(layout, registry).items():
        register_view(spark, name, path)
    return run_query(spark, name_or_sql, args)


def domain_refresh_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of each domain table when it was refreshed after the first batch but not after the next."""
    use_utc(spark)
    layout = DataLayout(spark, data_dir)
    registry = SourceRegistry.from_frame(layout.registry_frame())

    def newest(records: DataFrame, name: str) -> DataFrame:
        return (keyed_changes(decode(records), registry).groupBy("local_table")
                .agg(F.max("event_time").alias(name)))

    names = spark.createDataFrame([(e.local_table, e.qualified_local.lower()) for e in registry.local_tables()],
                                  "local_table string, source string")
    versions = (names.join(newest(layout.records(), "refreshed_version"), "local_table", "left")
                .join(newest(layout.table("cdc_next_records"), "_next"), "local_table", "left")
                .select("source", "refreshed_version",
                        F.greatest("refreshed_version", "_next").alias("source_version")))
    return dm.refresh_lag(from_table(layout.domain_files()), versions)


def deliver_domain_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next batch of changes does to the domain tables, key by key, for their consumers.

    Each added or changed key is published with its new rows, each removed key
    without any, under ``delivered/`` in the store.
    """
    from tidewater.jobs.ingest import make_ingest

    layout, ingest = make_ingest(spark, data_dir, "deliver")
    keyed, winners = ingest.winners(ingest.decode(layout.records()))
    ingest.apply_all(winners, keyed)
    runner = domain_runner(layout, ingest)
    tables = [t for t in dm.domain_tables(from_table(layout.domain_files()))
              if all(s in runner.sources for s in t.source_names)]
    for table in tables:
        runner.refresh(table)
    before = {t: runner.store.current_path(t.store_name) for t in tables}
    propagate(ingest, runner, tables, layout.table("cdc_next_records"))
    result = spark.createDataFrame([], "domain string, table_name string, key string, change string")
    for table in tables:
        if before[table] is None:
            continue
        after, name = runner.store.read(table.store_name), f"{table.domain}/{table.name}"
        changes = dm.changed_keys(runner.store.read_path(before[table]), after, table.primary_key)
        changes = runner.store.read_path(runner.store.replace(f"domain_changes/{name}", changes))
        rows = after.select(F.col(table.primary_key).cast("string").alias("key"),
                            F.struct(*after.columns).alias("row"))
        messages = changes.join(rows, "key", "left").select(
            F.lit(f"{table.domain}.{table.name}").alias("partition_key"),
            F.to_json(F.struct("key", "change", "row")).alias("data"))
        runner.store.replace(f"delivered/{name}", chunk_records(messages))
        result = result.unionByName(changes.select(
            F.lit(table.domain).alias("domain"), F.lit(table.name).alias("table_name"), "key", "change"))
    return result


def redeploy_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edited definition files put into force; what that does to each domain table."""
    layout, registry, runner = _runner(spark, data_dir, "redeploy")
    files = from_table(layout.domain_files())
    return dm.redeploy(runner, files, dm.edited_files(files, from_table(layout.table("domain_file_changes"))))
