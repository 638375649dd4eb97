"""Keyed change sets: registered data events with their key and order.

Every function here reduces or annotates events per (local_table, key).  The
reductions are ``groupBy`` aggregations, so partial aggregation runs before the
shuffle and a hot key (one booking can carry a tenth of all events) collapses
to one row per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.ordering import stream_order
from tidewater.operators.envelope import OPERATIONS
from tidewater.session import MAX_DOCUMENT_PARTS, cut_lineage
from tidewater.sources.registry import SourceRegistry, resolve_sources, upstream_name

KEYED_COLUMNS = [
    "local_schema", "local_table", "key_column", "key", "operation", "event_time",
    "sequence_number", "approximate_arrival_timestamp", "event_order", "doc",
]


def keyed_changes(decoded: DataFrame, registry: SourceRegistry, *,
                  keep_null_keys: bool = False) -> DataFrame:
    """Registered data events with a change operation, with key text and order.

    ``decoded`` comes from :func:`decode`; an ``event_order`` column is used if
    present (documents from files), else the stream position orders ties.
    """
    if "event_order" not in decoded.columns:
        decoded = decoded.withColumn("event_order", stream_order("sequence_number"))
    events = decoded.where((F.col("record_type") == "data") & F.col("operation").isin(*OPERATIONS))
    resolved = resolve_sources(events, registry).where(F.col("local_table").isNotNull())
    keyed = resolved.withColumn("key", registry.key_text(F.col("doc"), F.col("key_column")))
    if not keep_null_keys:
        keyed = keyed.where(F.col("key").isNotNull())
    extra = [c for c in keyed.columns if c not in KEYED_COLUMNS and c in ("path", "position")]
    return keyed.select(*KEYED_COLUMNS, *extra)


# What tells rows of all local tables apart.
ROW_KEY = ("local_schema", "local_table", "key")
# What tells their events apart: replays of an event agree in all of these.
EVENT_KEY = (*ROW_KEY, "event_order")


def version_of(prefix: str = "") -> F.Column:
    """Ordering of events: event time, then the tie-break key."""
    return F.struct(F.col(f"{prefix}event_time"), F.col(f"{prefix}event_order"))


def dealt_by_event(keyed: DataFrame, by: tuple[str, ...] = ("event_order",)) -> DataFrame:
    """The events in equal parts, however large the files are that they come from.

    Aggregates sort whole documents, so a task needs memory for all it is
    given.  Replays of an event stay together, and a hot key is spread.
    """
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(min(parts, MAX_DOCUMENT_PARTS), *by)


def newest_per_key(keyed: DataFrame, by: tuple[str, ...] = ROW_KEY) -> DataFrame:
    """The newest event per group, by event time then tie-break order.

    Replays (identical records) collapse into one.  ``max_by`` is a plain
    aggregate, so each task pre-reduces its rows before the shuffle.
    """
    if "doc" in keyed.columns:
        keyed = dealt_by_event(keyed, by if "event_order" in by else ("event_order",))
    payload_cols = [c for c in keyed.columns if c not in by]
    winner = F.max_by(F.struct(*payload_cols), version_of())
    return keyed.groupBy(*by).agg(winner.alias("w")).select(*by, "w.*")


def distinct_events(keyed: DataFrame) -> DataFrame:
    """Each event once, with whether it is the ``newest`` of its key.

    The newest events are found on the columns that decide it, so each document
    is shuffled once, and a hot key's documents are spread.
    """
    # A join matches no nulls; like a null, an empty order comes before all others.
    keyed = keyed.withColumn("event_order", F.coalesce("event_order", F.lit("")))
    newest = newest_per_key(keyed.select(*EVENT_KEY, "event_time")).select(*EVENT_KEY, F.lit(True).alias("newest"))
    events = newest_per_key(keyed, EVENT_KEY).join(dealt_by_event(newest, EVENT_KEY), [*EVENT_KEY], "left")
    return events.withColumns({"event_order": F.nullif("event_order", F.lit("")),
                               "newest": F.coalesce("newest", F.lit(False))})


def without_documents(keyed: DataFrame) -> DataFrame:
    """The columns that decide which event is newest, so that no document is shuffled."""
    return keyed.select(*ROW_KEY, "operation", "event_time", "event_order", "sequence_number")


def latest_change_per_key(keyed: DataFrame) -> DataFrame:
    """One row per (local_table, key): the newest event's operation, time and position."""
    return newest_per_key(without_documents(keyed)).select(
        "local_table", "key", "operation", "event_time", "sequence_number")


def dedupe_per_operation(keyed: DataFrame) -> DataFrame:
    """One row per (local_table, key, operation): the newest event of each operation."""
    return newest_per_key(without_documents(keyed), (*ROW_KEY, "operation")).select(
        "local_table", "key", "operation", "event_time", "sequence_number")


def range_spread(frame: DataFrame, keys: list[str], order: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (keys, order), tagged with their partition, checkpointed.

    Range partitioning splits a hot key's events across partitions in version
    order, so per-key work can be done per (partition, key) and stitched with
    small per-partition summaries.  The checkpoint fixes the partition of
    every row for the several reads that follow.
    """
    n = partitions or int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = frame.repartitionByRange(n, *keys, *order)
    return cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))


def order_changes(keyed: DataFrame, partitions: int | None = None) -> DataFrame:
    """1-based rank of each event among its key's events, in event order.

    Skew-safe: within each range partition a key's events are numbered
    locally; the offset is the number of the key's events in earlier
    partitions (a window over one row per partition and key).  No task ever
    holds more than its range partition, however hot a key is.
    """
    keys, order = [*ROW_KEY], ["event_time", "event_order"]
    base = keyed.select(*keys, "sequence_number", *order)
    spread_rows = range_spread(base, keys, order, partitions)
    local = spread_rows.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part", *keys).orderBy(*order)))
    counts = spread_rows.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*keys).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = local.join(offsets, ["_part", *keys], "inner")
    return ranked.select("local_table", "key", "sequence_number", "event_time",
                         (F.col("_local") + F.col("_offset")).cast("int").alias("rank"))


def changed_tables(decoded: DataFrame) -> DataFrame:
    """Distinct upstream (schema, table) with data events, case kept, with counts."""
    return (decoded.where(F.col("record_type") == "data")
            .groupBy("schema_name", "table_name")
            .agg(F.count(F.lit(1)).alias("events")))


def with_newer_arrival(keyed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each event once, with the earliest arrival (``_newer``) of a newer event of its key.

    The earliest arrival among strictly newer events of a key is a suffix
    minimum in version order.  It is computed skew-safely: a suffix minimum
    within each range partition, combined with the minimum of the key's later
    partitions (one summary row per partition and key).  Replays count once.
    """
    keys, order = [*ROW_KEY], ["event_time", "event_order"]
    distinct = keyed.groupBy(*keys, "sequence_number", *order).agg(
        F.min("approximate_arrival_timestamp").alias("approximate_arrival_timestamp"))
    spread_rows = range_spread(distinct, keys, order, partitions)
    arrival = F.col("approximate_arrival_timestamp")
    # Newest first, so that each row extends the minimum of the rows before it.
    later_here = (Window.partitionBy("_part", *keys).orderBy(*[F.desc(c) for c in order])
                  .rowsBetween(Window.unboundedPreceding, -1))
    local = spread_rows.withColumn("_here", F.min(arrival).over(later_here))
    mins = spread_rows.groupBy("_part", *keys).agg(F.min(arrival).alias("_m"))
    later_parts = (Window.partitionBy(*keys).orderBy(F.desc("_part"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    beyond = mins.withColumn("_beyond", F.min("_m").over(later_parts)).drop("_m")
    joined = local.join(beyond, ["_part", *keys], "inner")
    return joined.withColumn("_newer", F.least("_here", "_beyond"))


def late_changes(keyed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Events that arrived after a newer event for the same key, with the delay in seconds."""
    arrival = F.col("approximate_arrival_timestamp")
    late = with_newer_arrival(keyed, partitions).where(F.col("_newer") < arrival)
    lag = (F.unix_micros(arrival) - F.unix_micros(F.col("_newer"))) / F.lit(1_000_000.0)
    return late.select("local_table", "key", "sequence_number", "event_time", lag.alias("lag_seconds"))


def late_change_rate(keyed: DataFrame) -> DataFrame:
    """Events and late events per local table and UTC day of arrival, with the late share."""
    arrival = F.col("approximate_arrival_timestamp")
    return (with_newer_arrival(keyed)
            .groupBy("local_table", F.to_date(arrival).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("_newer") < arrival).alias("late_events"))
            .withColumn("late_share", F.col("late_events") / F.col("events")))


def unregistered_sources(decoded: DataFrame, registry: SourceRegistry) -> DataFrame:
    """Upstream names that send events but have no registry entry."""
    events = decoded.where(F.col("schema_name").isNotNull() & F.col("table_name").isNotNull())
    resolved = resolve_sources(events, registry).where(F.col("local_table").isNull())
    return (resolved.groupBy(upstream_name("schema_name", "table_name").alias("source_name"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def change_volume_by_table(decoded: DataFrame, registry: SourceRegistry) -> DataFrame:
    """Events per local table, operation and arrival hour (UTC)."""
    events = decoded.where(F.col("record_type").isin("data", "control"))
    resolved = resolve_sources(events, registry)
    return (resolved.groupBy(
                "local_table", "operation",
                F.date_trunc("hour", "approximate_arrival_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events")))
