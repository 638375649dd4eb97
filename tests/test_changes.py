"""Change semantics on small hand-built batches, checked against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.operators.changes import keyed_changes, late_changes, order_changes
from tidewater.operators.envelope import decode
from tidewater.operators.merge import (
    bootstrap_table,
    delete_by_keys,
    merge_evolving,
    merge_per_operation,
    merge_versioned,
    with_versions,
)
from tidewater.functions.ordering import sequence_order
from tidewater.operators.changes import  late_changes
from tidewater.sources.registry import SourceEntry, SourceRegistry

SCHEMA = StructType([StructField("ID", LongType()), StructField("NAME", StringType()),
                     StructField("N", LongType())])
T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def registry(spark) -> SourceRegistry:
    entries = [SourceEntry(f"{s}.people", s.upper(), "PEOPLE", "demo", "people", "ID", SCHEMA)
               for s in ("oms", "sys")]
    return SourceRegistry(spark, entries)


def doc(op: str, seconds: int, row: dict | None, schema_name="OMS", table="PEOPLE",
        record_type="data") -> str:
    ts = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    d = {"metadata": {"timestamp": ts, "record-type": record_type, "operation": op,
                      "schema-name": schema_name, "table-name": table}}
    if row is not None:
        d["data"] = row
    return json.dumps(d)


def target(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def model_merge(target_rows, events):
    """Newest event per key decides: delete removes, anything else replaces the row."""
    table = {r[0]: r for r in target_rows}
    newest = {}
    for seq, (op, t, row) in enumerate(events):
        if row is None or row.get("ID") is None:
            continue
        key = row["ID"]
        if key not in newest or (t, seq) > newest[key][0]:
            newest[key] = ((t, seq), op, row)
    for key, (_, op, row) in newest.items():
        if op == "delete":
            table.pop(key, None)
        else:
            table[key] = (key, row.get("NAME"), row.get("N"))
    return sorted(table.values())


def model_per_operation(target_rows, events):
    """One event per key and operation takes part; the newest that has an effect decides.

    An insert has none on a present key, and a delete of an absent key inserts
    the deleted row.
    """
    table = {r[0]: r for r in target_rows}
    newest = {}
    for seq, (op, t, row) in enumerate(events):
        if row is not None and row.get("ID") is not None:
            newest[row["ID"], op] = max(newest.get((row["ID"], op), (-1, -1, None)), (t, seq, row), key=lambda e: e[:2])
    for key in {k for k, _ in newest}:
        effects = [(*newest[key, op][:2], op) for op in ("load", "insert", "update", "delete")
                   if (key, op) in newest and not (op == "insert" and key in table)]
        if not effects:
            continue
        op = max(effects)[2]
        row = newest[key, op][2]
        if op == "delete" and key in table:
            del table[key]
        else:
            table[key] = (key, row.get("NAME"), row.get("N"))
    return sorted(table.values())


def test_delete_by_keys_ignores_null_keys(spark):
    tgt = target(spark, [(1, "a", 1), (2, "b", 2)])
    doomed = spark.createDataFrame([("1",), (None,)], "key string")
    assert [r["ID"] for r in delete_by_keys(tgt, doomed, "ID").collect()] == [2]


def test_stream_positions_of_any_length_order_as_numbers(spark):
    positions = ["9", "10", "007", "0", "1" + "0" * 70, "9" * 70, " 12 "]
    rows = spark.createDataFrame([(p,) for p in positions], "p string")
    ordered = [r.p for r in rows.orderBy(sequence_order("p")).collect()]
    assert ordered == sorted(positions, key=int)
