"""Ingest: apply a batch of change records to the current-state tables.

One batch goes through: archive (unchanged, under its batch id), quarantine
of records that are not change documents, decode once, reduce to the newest
event per key (checkpointed), merge into each structured table, merge the same
cast change sets into the curated tables, and republish the applied events.
Every write is keyed by batch id or guarded by stored versions, so replaying a
batch after a failure changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ordering import file_order
from tidewater.operators.changes import (
    distinct_events,
    keyed_changes,
    newest_per_key,
    unregistered_sources,
)
from tidewater.operators.envelope import decode, encode_envelope, reject_reason
from tidewater.operators.merge import DELETED, HIDDEN_COLUMNS, REPLACED, live_rows, rows_to_replace, with_versions
from tidewater.operators.payload import apply_casts
from tidewater.plans.publish import chunk_records, publish_events
from tidewater.plans.state import conform, empty_table, live_keys, merge_table
from tidewater.plans.storage import TableStore
from tidewater.session import cut_lineage, document_parts
from tidewater.sources.registry import SourceEntry, SourceRegistry

log = logging.getLogger(__name__)

OUTBOUND_SCHEMA = "partition_key string, data string, sequence_number string, chunk int, batch_id string"
APPLY_SCHEMA = "local_table string, status string, live_rows bigint, events_applied bigint"

# Table merges submitted to the scheduler at the same time.
MAX_CONCURRENT_WRITES = 6


def file_records_as_events(docs: DataFrame) -> DataFrame:
    """Documents read from landed files, shaped like stream records.

    The file's modification time stands in for the arrival time and
    (path, position) orders documents with equal event times.
    """
    return docs.select(
        F.col("partition_key"), F.lit(None).cast("string").alias("sequence_number"),
        F.col("arrival").alias("approximate_arrival_timestamp"), "data",
        F.lit(None).cast("string").alias("stream_name"), "path", "position",
        file_order("path", "position").alias("event_order"))


def archive_raw(records: DataFrame, location: str, batch_id: str) -> None:
    """Store the batch unchanged under ``batch_id``; rewriting the same id replaces it."""
    (records.withColumn("batch_id", F.lit(batch_id)).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(location))


@dataclass
class Ingest:
    """Applies change batches to the structured and curated tables of a store."""

    spark: SparkSession
    registry: SourceRegistry
    store: TableStore
    snapshots: dict[str, DataFrame] = field(default_factory=dict)
    curated_transforms: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    sender_factory: Callable | None = None

    def structured_name(self, entry: SourceEntry) -> str:
        return f"structured/{entry.local_schema}/{entry.local_table}"

    def curated_name(self, entry: SourceEntry) -> str:
        return f"curated/{entry.local_schema}/{entry.local_table}"

    def _target(self, name: str, entry: SourceEntry) -> DataFrame | None:
        stored = self.store.read(name)
        if stored is not None:
            return stored
        snapshot = self.registry.of_table(entry, self.snapshots)
        return None if snapshot is None else conform(snapshot, entry.schema)

    def decode(self, records: DataFrame) -> DataFrame:
        """The batch with its documents, parsed once and kept for all the steps that read them."""
        return cut_lineage(decode(records))

    def report_unregistered(self, decoded: DataFrame, batch_id: str) -> None:
        """Store which upstream tables of the batch have no registry entry."""
        (unregistered_sources(decoded, self.registry).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.store.table_path("unregistered")))

    def winners(self, decoded: DataFrame, keep_events: bool = False) -> tuple[DataFrame, DataFrame]:
        """(keyed events, newest event per key checkpointed) of a decoded batch.

        With ``keep_events`` the events are checkpointed too, each of them once,
        so that later steps can use them without another shuffle.
        """
        keyed = keyed_changes(decoded, self.registry)
        with document_parts(decoded):
            if not keep_events:
                return keyed, cut_lineage(newest_per_key(keyed))
            events = cut_lineage(distinct_events(keyed))
        # As many parts as the batch came in; one for each shuffled part would leave tables of small files.
        newest = events.where("newest").coalesce(decoded.rdd.getNumPartitions())
        return events.drop("newest"), cut_lineage(newest.drop("newest"))

    def create_missing(self) -> None:
        """Store every registered table that has no version yet: its snapshot, or no rows.

        From then on merges write changed rows only.
        """
        for entry in self.registry.local_tables():
            name = self.structured_name(entry)
            if not self.store.exists(name):
                rows = self._target(name, entry)
                rows = empty_table(self.spark, entry.schema) if rows is None else rows
                self.store.replace(name, apply_casts(with_versions(rows), entry.casts))

    def merge_stats(self, entry: SourceEntry, since: str | None = None) -> dict:
        """Live rows of a table, and what its last merge did; zeros if that is no newer than version ``since``."""
        path = self.store.current_path(self.structured_name(entry))
        stats = self.store.stats(path)
        done = stats if path != since else {}
        return {"live": stats["live"]} | {name: done.get(name, 0) for name in ("inserted", "updated", "deleted")}

    def _takes_rows(self, name: str, entry: SourceEntry) -> bool:
        """Whether a stored table can take changed rows alone: it has the declared columns and few layers."""
        return self.store.takes_rows(name) and (
            sorted(self.store.read(name).columns) == sorted([*entry.schema.names, *HIDDEN_COLUMNS]))

    def _merge_rows(self, name: str, entry: SourceEntry, winners: DataFrame) -> int:
        """Write the rows that the batch changes, and note what it did; returns the number of live rows."""
        before = self.store.current_path(name)
        mine = winners.where(entry.owns())
        rows = rows_to_replace(self.store.read_path(before), mine, entry.schema, entry.key_column)
        rows = cut_lineage(apply_casts(rows, entry.casts))
        live, known = ~F.col(DELETED), F.col(REPLACED) > 0
        done = rows.agg(
            F.count_if(live & ~known).alias("inserted"), F.count_if(live & known).alias("updated"),
            F.count_if(~live & known).alias("deleted"), F.count("*").alias("rows"),
            (F.count_if(live) - F.coalesce(F.sum(REPLACED), F.lit(0))).alias("more")).first().asDict()
        total = self.store.stats(before)["live"] + done.pop("more")
        if done.pop("rows"):
            path = self.store.replace_rows(name, rows, entry.key_column)
            self.store.write_stats(path, {"live": total, **done})
        return total

    def apply(self, winners: DataFrame, keyed: DataFrame, curated: bool = False,
              raise_on_failure: bool = True) -> DataFrame:
        """Merge the winners into every local table with events; one status row each."""
        return self.apply_all(winners, keyed, (curated,), raise_on_failure)[curated]

    def apply_all(self, winners: DataFrame, keyed: DataFrame, kinds: tuple[bool, ...] = (False, True),
                  raise_on_failure: bool = True) -> dict[bool, DataFrame]:
        """Merge into structured (False) and/or curated (True) tables; status per kind.

        The tables are independent, so their jobs are submitted concurrently
        and the scheduler interleaves them; a failing table does not stop the
        others.  A stored table takes the changed rows alone; only its first
        merge, or one with a curated transform, writes it whole.
        """
        counts = {f"{r['local_schema']}.{r['local_table']}": r["n"] for r in
                  keyed.groupBy("local_schema", "local_table").agg(
                      F.count_distinct("event_order").alias("n")).collect()}
        work = [(entry, curated) for curated in kinds for entry in self.registry.local_tables()
                if entry.qualified_local in counts]

        def run(item):
            entry, curated = item
            name = self.curated_name(entry) if curated else self.structured_name(entry)
            try:
                transform = self.registry.of_table(entry, self.curated_transforms) if curated else None
                if transform is None and self._takes_rows(name, entry):
                    live = self._merge_rows(name, entry, winners)
                else:
                    merged = merge_table(entry, self._target(name, entry), winners)
                    _, live = self.store.replace_counted(name, transform(merged) if transform else merged)
                return (entry.local_table, "ok", live, counts[entry.qualified_local])
            except Exception:
                log.exception("merge into %s failed", name)
                return (entry.local_table, "failed", None, counts[entry.qualified_local])

        with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
            results = list(pool.map(run, work))
        out, failed = {}, []
        for kind in kinds:
            rows = [r for (_, c), r in zip(work, results) if c == kind]
            failed += [r[0] for r in rows if r[1] == "failed"]
            out[kind] = self.spark.createDataFrame(rows, APPLY_SCHEMA)
        if failed and raise_on_failure:
            raise RuntimeError(f"merge failed for tables {sorted(set(failed))}; the others were written")
        return out

    def republish(self, applied: DataFrame, batch_id: str) -> DataFrame:
        """Events as outbound records keyed by ``schema.table``.

        Consumers get every event of a registered table once, not only the
        newest per key.  What an earlier batch sent is not sent again.
        """
        applied, positions = self.unsent(applied, batch_id)
        outbound = encode_envelope(applied.withColumns({
            "record_type": F.lit("data"),
            "schema_name": F.try_variant_get("doc", "$.metadata['schema-name']", "string"),
            "table_name": F.try_variant_get("doc", "$.metadata['table-name']", "string")}))
        if self.sender_factory is not None:
            chunked = publish_events(outbound, self.sender_factory)
            archive_raw(chunked.where("chunk is null"), self.store.table_path("outbound"), batch_id)
        else:
            chunked = chunk_records(outbound, "sequence_number")
            archive_raw(chunked, self.store.table_path("outbound"), batch_id)
        archive_raw(positions, self.store.table_path("sent"), batch_id)
        return chunked

    def unsent(self, applied: DataFrame, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """(events that no other batch has sent on, their positions in the stream).

        Of the log of sent events only the part from the batch's first position
        on is read, so its cost does not grow with the stream's age.  It is read
        once, to find the few positions that the batch has again.
        """
        positions = applied.select("event_order")
        path = self.store.table_path("sent")
        if not self.store.fs.exists(path):
            return applied, positions
        positions = cut_lineage(positions)
        first = positions.agg(F.min("event_order")).first()[0]
        sent = (self.spark.read.schema("event_order string, batch_id string").parquet(path)
                .where((F.col("batch_id") != batch_id) & (F.col("event_order") >= F.lit(first))))
        again = cut_lineage(sent.select("event_order").join(positions, "event_order", "left_semi").distinct())
        return tuple(frame.join(again, "event_order", "left_anti") for frame in (applied, positions))

    def sent_records(self) -> DataFrame:
        """What consumers find on the outbound stream when the store stands in for it."""
        return self._outbound().where("chunk is not null")

    def unsendable_records(self) -> DataFrame:
        """Applied events that are too large for the outbound stream, kept for another way of delivery."""
        return self._outbound().where("chunk is null")

    def _outbound(self) -> DataFrame:
        path = self.store.table_path("outbound")
        if not self.store.fs.exists(path):
            return self.spark.createDataFrame([], OUTBOUND_SCHEMA)
        return self.spark.read.schema(OUTBOUND_SCHEMA).parquet(path)

    def ingest_batch(self, records: DataFrame, batch_id: str) -> DataFrame:
        """Run the whole batch; returns the apply status of the structured tables."""
        archive_raw(records, self.store.table_path("raw"), batch_id)
        decoded = self.decode(records)
        # Only what has no record type is parsed again, to find out why.
        rejects = (decoded.where(F.col("record_type").isNull()).select(*records.columns)
                   .withColumn("reason", reject_reason("data"))
                   .where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id)))
        (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.store.table_path("rejects")))
        self.report_unregistered(decoded, batch_id)
        events, winners = self.winners(decoded, keep_events=True)
        status = self.apply_all(winners, events)[False]
        with document_parts(decoded):
            self.republish(events, batch_id)
        return status

    def current(self, entry: SourceEntry, curated: bool = False) -> DataFrame | None:
        """Live rows of a local table as ingested so far; without events it is its snapshot."""
        name = self.curated_name(entry) if curated else self.structured_name(entry)
        rows = self._target(name, entry)
        if rows is None:
            return None
        rows = with_versions(rows)
        transform = self.registry.of_table(entry, self.curated_transforms) if curated else None
        if transform is not None and not self.store.exists(name):
            rows = transform(rows)
        return live_rows(rows)

    def live_keys(self, *more: str) -> DataFrame:
        """(local_table, key, version_time, operation) of every live row, and ``more`` of its columns."""
        frames = []
        for entry in self.registry.local_tables():
            stored = self._target(self.structured_name(entry), entry)
            if stored is None:
                continue
            frames.append(live_keys(entry.local_table, entry, with_versions(stored), *more))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def table_paths(self, curated: bool = True) -> dict[str, str]:
        """Current folder of each stored local table by its ``schema.table`` name."""
        out = {}
        for entry in self.registry.local_tables():
            name = self.curated_name(entry) if curated else self.structured_name(entry)
            path = self.store.current_path(name)
            if path is not None:
                out[entry.qualified_local.lower()] = path
        return out

