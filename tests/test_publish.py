"""What reaches the outbound stream, and what is kept because it is too large for it."""

from __future__ import annotations

import json
import uuid

from tests.test_registry import NOTES, REGISTRY, batch
from tidewater.operators.changes import ROW_KEY
from tidewater.plans.ingest import Ingest
from tidewater.plans.publish import MAX_CHUNK_BYTES, publish_events
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir
from tidewater.sources.registry import SourceRegistry


def file_sender(folder: str):
    """A sender that writes each chunk it gets to a file of its own, and throttles its first record once."""
    def connect():
        calls = []

        def send(chunk):
            refused = [] if calls else [0]
            calls.append(len(chunk))
            taken = [list(r) for i, r in enumerate(chunk) if i not in refused]
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
                json.dump(taken, out)
            return refused

        return send

    return connect


def sent_to(folder) -> list[list]:
    return [json.loads(f.read_text()) for f in folder.iterdir()]


def test_every_record_is_sent_once_in_the_pass_that_returns_it(spark, tmp_path):
    rows = [("k", f"record {i}") for i in range(1_200)] + [("k", "x" * (MAX_CHUNK_BYTES + 1)), ("k", None)]
    frame = spark.createDataFrame(rows, "partition_key string, data string").repartition(3)
    result = publish_events(frame, file_sender(str(tmp_path)))
    assert result.where("chunk is null").count() == 1 and result.count() == 1_201
    chunks = sent_to(tmp_path)
    assert sorted(data for chunk in chunks for _, data in chunk) == sorted(data for _, data in rows[:1_200])
    assert max(map(len, chunks)) <= 499


def test_events_too_large_to_send_are_applied_and_kept(spark, tmp_path):
    registry = SourceRegistry.from_frame(spark.createDataFrame(
        [("a.notes", "a", "NOTES", "a", "notes", "ID", NOTES.json())], REGISTRY))
    events = [(1, "A", "NOTES", "insert", {"ID": 1, "NOTE": "short"}),
              (2, "A", "NOTES", "insert", {"ID": 2, "NOTE": "x" * MAX_CHUNK_BYTES})]
    for sender in (None, file_sender(str(tmp_path))):
        ingest = Ingest(spark, registry, TableStore(spark, run_dir(spark, "large-events")), sender_factory=sender)
        keyed, winners = ingest.winners(ingest.decode(batch(spark, events)))
        ingest.apply(winners, keyed)
        ingest.republish(keyed.dropDuplicates([*ROW_KEY, "event_order"]), "b1")
        assert ingest.current(registry.entry("notes")).count() == 2
        assert ingest.unsendable_records().count() == 1
        assert ingest.sent_records().count() == (1 if sender is None else 0)
    assert [json.loads(data)["data"]["ID"] for chunk in sent_to(tmp_path) for _, data in chunk] == [1]


def test_an_event_sent_by_an_earlier_batch_is_not_sent_again(spark):
    registry = SourceRegistry.from_frame(spark.createDataFrame(
        [("a.notes", "a", "NOTES", "a", "notes", "ID", NOTES.json())], REGISTRY))
    ingest = Ingest(spark, registry, TableStore(spark, run_dir(spark, "sent-once")))
    events = [(n, "A", "NOTES", "update", {"ID": n % 2, "NOTE": f"note {n}"}) for n in range(1, 6)]
    for name, some in (("b1", events[:3]), ("b2", events[1:] + events[3:]), ("b2", events[1:] + events[3:])):
        ingest.ingest_batch(batch(spark, some), name)
    sent = sorted((r.sequence_number, r.batch_id) for r in ingest.sent_records().collect())
    assert sent == [("1", "b1"), ("2", "b1"), ("3", "b1"), ("4", "b2"), ("5", "b2")]
    assert spark.read.parquet(ingest.store.table_path("sent")).count() == 5


def test_stored_events_are_sent_on_without_another_shuffle(spark):
    registry = SourceRegistry.from_frame(spark.createDataFrame(
        [("a.notes", "a", "NOTES", "a", "notes", "ID", NOTES.json())], REGISTRY))
    ingest = Ingest(spark, registry, TableStore(spark, run_dir(spark, "stored-events")))
    rows = [(n, "A", "NOTES", "update", {"ID": n % 2, "NOTE": f"note {n}"}) for n in (1, 2, 3, 3)]
    events, winners = ingest.winners(ingest.decode(batch(spark, rows)), keep_events=True)
    assert "Exchange" not in events._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.sequence_number for r in events.collect()) == ["1", "2", "3"]
    assert sorted(r.sequence_number for r in winners.collect()) == ["2", "3"]
