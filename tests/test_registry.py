"""Local tables told apart by schema and name, and sources registered while the feed runs."""

from __future__ import annotations

import json

from pyspark.sql.types import StructType

from tidewater.operators.changes import latest_change_per_key
from tidewater.operators.envelope import decode
from tidewater.plans.ingest import Ingest
from tidewater.plans.onboarding import events_of_table, onboard_source, payload_columns, stored_registry
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir
from tidewater.sources.registry import SourceRegistry

RECORDS = ("partition_key string, sequence_number string, approximate_arrival_timestamp timestamp, data string, "
           "stream_name string")
REGISTRY = ("source_name string, upstream_schema string, upstream_table string, local_schema string, "
            "local_table string, key_column string, schema_json string")
NOTES = StructType().add("ID", "long").add("NOTE", "string")


def batch(spark, events):
    """Stream records of (position, schema, table, operation, row), made up for the test."""
    return spark.createDataFrame([(f"{schema}.{table}", str(n), None, json.dumps({"data": row, "metadata": {
        "timestamp": f"2024-01-01T00:00:{n:02d}.000000Z", "record-type": "data", "operation": operation,
        "schema-name": schema, "table-name": table}}), None) for n, schema, table, operation, row in events], RECORDS)


def test_equal_names_in_two_schemas_stay_two_tables(spark):
    frame = spark.createDataFrame([(f"{s}.notes", s, "NOTES", s, "notes", "ID", NOTES.json()) for s in ("a", "b")],
                                  REGISTRY)
    store = TableStore(spark, run_dir(spark, "two-schemas"))
    snapshots = {"notes": spark.createDataFrame([(7, "old")], NOTES)}
    for events in ([(1, "A", "NOTES", "insert", {"ID": 1, "NOTE": "of a"}),
                    (2, "B", "NOTES", "insert", {"ID": 1, "NOTE": "of b"})],
                   [(3, "B", "NOTES", "delete", {"ID": 1}), (4, "A", "NOTES", "update", {"ID": 1, "NOTE": "new"}),
                    (5, "B", "NOTES", "insert", {"ID": 2, "NOTE": "two"})]):
        ingest = Ingest(spark, SourceRegistry.from_frame(frame), store, snapshots)
        keyed, winners = ingest.winners(decode(batch(spark, events)))
        ingest.apply(winners, keyed)
    rows = {name: sorted(map(tuple, ingest.current(ingest.registry.entry(name)).collect())) for name in ("a.notes", "b.notes")}
    assert rows == {"a.notes": [(1, "new"), (7, "old")], "b.notes": [(2, "two")]}
    assert latest_change_per_key(keyed).count() == 3


def test_a_source_registered_later_takes_part_in_later_batches(spark):
    first = decode(batch(spark, [(1, "S", "ALERTS", "insert", {"ALERT": 1, "CODE": "x"}),
                                 (2, "S", "ALERTS", "insert", {"ALERT": 2, "CODE": "y"})]))
    store = TableStore(spark, run_dir(spark, "late-source"))
    known = spark.createDataFrame([("a.notes", "a", "NOTES", "a", "notes", "ID", NOTES.json())], REGISTRY)
    events = events_of_table(first, "alerts")
    for _ in range(2):
        entry = onboard_source(store, known, events, "ALERTS", "local", "ALERT", payload_columns(events, "ALERT"))
    assert {e.source_name for e in stored_registry(store).entries} == {"a.notes", "s.alerts"}
    later = decode(batch(spark, [(3, "S", "ALERTS", "delete", {"ALERT": 1}), (4, "S", "ALERTS", "load", {"ALERT": 3}),
                                 (5, "A", "NOTES", "insert", {"ID": 1, "NOTE": "n"})]))
    for decoded in (first, later):
        ingest = Ingest(spark, stored_registry(store), store)
        keyed, winners = ingest.winners(decoded)
        ingest.apply(winners, keyed)
    assert sorted(map(tuple, ingest.current(entry).collect())) == [(2, "y"), (3, None)]
    assert ingest.current(ingest.registry.entry("a.notes")).count() == 1
    assert onboard_source(store, known, events.where("false"), "ALERTS", "local", "ALERT", NOTES) is None
