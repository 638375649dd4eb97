"""Landed files, notices and publishing on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
import pytest

from tidewater.plans.publish import (
    MAX_CHUNK_BYTES,
    MAX_CHUNK_RECORDS,
    chunk_records,
    publish_events,
    rows_as_json,
    send_with_retries,
)
from tidewater.sources.change_files import BATCH_CHARACTERS, read_change_files, split_documents, split_files
from tidewater.sources.notices import missing_notified_files, read_notified_files

T = dt.datetime(2026, 3, 1, 12, 0, 0)


def meta(table: str) -> dict:
    return {"timestamp": "2026-03-01T10:00:00Z", "record-type": "data", "operation": "update",
            "schema-name": "OMS_OWNER", "table-name": table}


def files(spark, contents: dict[str, str]):
    rows = [(p, T, len(c.encode()), c.encode()) for p, c in contents.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_split_layouts():
    a = {"data": {"X": "has }{ inside"}, "metadata": meta("A")}
    b = {"data": {"X": 2}, "metadata": meta("B")}
    compact = json.dumps(a) + json.dumps(b)
    pretty = json.dumps(a, indent="\t").replace("\n", "\r\n") + json.dumps(b, indent=2)
    lines = json.dumps(a) + "\n" + json.dumps(b) + "\n"
    array = json.dumps([a, b])
    for text in (compact, pretty, lines, array):
        out = list(split_documents(text))
        assert [k for k, _, _ in out] == ["OMS_OWNER.A", "OMS_OWNER.B"]
        assert [json.loads(d) for _, d, _ in out] == [a, b]
        assert all(e is None for _, _, e in out)
    assert list(split_documents("")) == []
    tail = list(split_documents(compact + '{"data": {"X": 3'))
    assert len(tail) == 3 and tail[2] == (None, None, '{"data": {"X": 3')


def test_read_change_files_positions_and_errors(spark):
    a = {"data": {"X": 1}, "metadata": meta("A")}
    frame = files(spark, {"s3://b/one file (1).json": json.dumps(a) * 2 + "{broken",
                          "s3://b/empty.json": ""})
    out = read_change_files(frame).orderBy("path", "position").collect()
    assert [(r["path"], r["position"], r["error"] is None) for r in out] == [
        ("s3://b/one file (1).json", 0, True), ("s3://b/one file (1).json", 1, True),
        ("s3://b/one file (1).json", 2, False)]
    assert out[0]["arrival"] == T and out[2]["data"] is None and out[2]["error"] == "{broken"


def test_notified_files_are_read_once_and_missing_reported(spark):
    a = {"data": {"X": 1}, "metadata": meta("A")}
    frame = files(spark, {"s3://bkt/dir/a b(1).json": json.dumps(a), "s3://bkt/other.json": json.dumps(a)})

    def notice(key):
        return json.dumps({"Records": [{"s3": {"bucket": {"name": "bkt"}, "object": {"key": key}}}]})

    notices = spark.createDataFrame([
        ("m1", T, notice("dir/a+b%281%29.json")), ("m1", T + dt.timedelta(seconds=5), notice("dir/a+b%281%29.json")),
        ("m2", T, notice("never.json")), ("m3", T, "not a notice at all")],
        "message_id string, received_at timestamp, body string")
    read = read_notified_files(notices, frame).collect()
    assert [r["path"] for r in read] == ["s3://bkt/dir/a b(1).json"]
    gaps = {(r["path"], r["kind"]) for r in missing_notified_files(notices, frame).collect()}
    assert gaps == {("s3://bkt/never.json", "missing"), ("s3://bkt/other.json", "unannounced")}


def test_chunks_respect_record_and_byte_limits(spark):
    big = "x" * (MAX_CHUNK_BYTES // 3)
    rows = [("k", big)] * 4 + [(None, "small")] * (MAX_CHUNK_RECORDS + 3) + [("k", None)]
    frame = spark.createDataFrame(rows, "partition_key string, data string").coalesce(1)
    out = chunk_records(frame).collect()
    assert len(out) == len(rows) - 1
    assert all(r["partition_key"] is not None for r in out)
    sizes, counts = {}, {}
    for r in out:
        sizes[r["chunk"]] = sizes.get(r["chunk"], 0) + len(r["data"].encode())
        counts[r["chunk"]] = counts.get(r["chunk"], 0) + 1
    assert max(sizes.values()) <= MAX_CHUNK_BYTES and max(counts.values()) <= MAX_CHUNK_RECORDS
    assert publish_events(frame, lambda: (lambda chunk: [])).count() == len(rows) - 1


def test_retries_then_failure():
    calls = []

    def throttled(chunk):
        calls.append(len(chunk))
        return [0]

    with pytest.raises(RuntimeError):
        send_with_retries(throttled, [("k", "a"), ("k", "b")], pause=0)
    assert calls == [2, 1, 1, 1]


def test_rows_as_json_leaves_out_nulls(spark):
    frame = spark.createDataFrame([(1, None, "x")], "id bigint, a string, b string")
    out = rows_as_json(frame, "use_of_force.report").collect()[0]
    assert out["partition_key"] == "use_of_force.report" and json.loads(out["data"]) == {"id": 1, "b": "x"}


def test_null_values_and_cut_off_arrays_keep_what_can_be_decoded():
    assert list(split_documents("null 1")) == [(None, "null", None), (None, "1", None)]
    assert list(split_documents('[{"a": 1}, {"b": 2}, {"c"')) == [
        (None, '{"a": 1}', None), (None, '{"b": 2}', None), (None, None, '{"c"')]


def test_records_of_many_files_are_handed_on_in_small_batches():
    document = json.dumps({"data": {"X": "x" * (BATCH_CHARACTERS // 4)}, "metadata": meta("A")})
    landed = pa.RecordBatch.from_pylist(
        [{"path": f"s3://b/{n}", "arrival": T, "content": (document * 3).encode()} for n in range(5)])
    out = list(split_files([landed]))
    assert max(len("".join(b.column("data").to_pylist())) for b in out) < 2 * BATCH_CHARACTERS
    places = [(r["path"], r["position"]) for b in out for r in b.to_pylist()]
    assert places == [(f"s3://b/{n}", position) for n in range(5) for position in range(3)]


def test_documents_of_a_file_are_decoded_one_after_the_other():
    text = json.dumps({"data": {f"C{n}": n for n in range(50)}, "metadata": meta("A")}) * 5000
    tracemalloc.start()
    try:
        assert sum(1 for _ in split_documents(text)) == 5000
        assert tracemalloc.get_traced_memory()[1] < len(text) / 10
    finally:
        tracemalloc.stop()
