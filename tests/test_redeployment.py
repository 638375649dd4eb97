"""Edited definitions, curated transforms, sent events and row history."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tidewater.jobs import changes_sql, state_sql
from tidewater.jobs.domains import _runner, redeploy_domains_job
from tidewater.jobs.ingest import (
    cast_structured_tables_job,
    curated_structured_diff_job,
    make_ingest,
    republished_events_job,
)
from tidewater.jobs.state import booking_location_history_job
from tidewater.operators.history import value_periods
from tidewater.operators.payload import cast_report
from tidewater.plans.domains import domain_tables, edited_files, redeploy, table_actions
from tidewater.sources.definitions import from_table

DAY = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booking_history_and_casts_match_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(booking_location_history_job(spark, path), duck(path), state_sql.BOOKING_PLACES_OVER_TIME)
    assert_same_rows(cast_structured_tables_job(spark, path), duck(path), state_sql.VALUES_KEPT_BY_CASTS)


def test_every_applied_event_is_sent_once_over_two_batches(spark):
    path = data_dir("odd")
    sent = republished_events_job(spark, path).cache()
    assert_same_rows(sent.drop("data"), duck(path), changes_sql.EVENTS_SENT_ON)
    given = dict(duck(path).execute("SELECT sequence_number, data FROM cdc_records WHERE data IS NOT NULL").fetchall())
    for row in sent.where("batch = 1").collect():
        assert json.loads(row["data"]) == json.loads(given[row["sequence_number"]])


def periods_by_hand(versions):
    """(key, place, from, to) from (key, time, order, deleted, place), one version after the other."""
    newest = {}
    for key, at, order, deleted, place in versions:
        if (key, at) not in newest or order > newest[key, at][0]:
            newest[key, at] = (order, deleted, place)
    found, opened = set(), {}
    for (key, at), (_, deleted, place) in sorted(newest.items(), key=lambda v: (v[0][0], v[0][1] or dt.datetime.min)):
        if key in opened and (deleted or opened[key][0] != place):
            before, since = opened.pop(key)
            found.add((key, before, since, at))
        if not deleted and key not in opened:
            opened[key] = (place, at)
    return found | {(key, place, since, None) for key, (place, since) in opened.items()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_periods_of_a_hot_key_join_up_across_partitions(spark, partitions):
    draw = random.Random(5)
    versions = [(key, None, "", False, "A") for key in range(4)]
    versions += [(draw.choice([0, 0, 0, 0, 1, 2, 9]), DAY + dt.timedelta(hours=draw.randrange(300)), f"{i:04}",
                  draw.random() < 0.1, draw.choice(["A", "B", None])) for i in range(600)]
    frame = spark.createDataFrame(versions, "id int, _version_time timestamp, _version_order string, "
                                            "_deleted boolean, place string")
    found = value_periods(frame, "id", ["place"], partitions).select("id", "place", "valid_from", "valid_to")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == periods_by_hand(versions)


def test_cast_report_counts_what_only_the_cast_loses(spark):
    frame = spark.createDataFrame(
        [("2026-02-30", "2026-01-01T10:00:00.123456789Z"), ("2026-01-02Tx", "2026-01-01"), (None, None)],
        "d string, t string")
    found = [tuple(r) for r in cast_report(frame, {"d": "date", "t": "timestamp"}).collect()]
    second = dt.datetime(2026, 1, 1, 10, 0, 0, 123456)
    assert found == [("d", 3, 1, 1, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=1)),
                     ("t", 3, 1, 1, second, second)]
    assert [r["live_rows"] for r in cast_report(frame.where("false"), {"d": "date"}).collect()] == [0]


def test_cast_tables_keep_their_types_over_a_further_batch(spark):
    casts = {"offenders": {"BIRTH_DATE": "date"}}
    layout, ingest = make_ingest(spark, data_dir("odd"), "test-casts", casts=casts)
    dates = []
    for _ in range(2):
        keyed, winners = ingest.winners(ingest.decode(layout.records()))
        ingest.apply(winners, keyed)
        people = ingest.current(ingest.registry.entry("offenders"))
        assert dict(people.dtypes)["BIRTH_DATE"] == "date"
        dates.append(people.where("BIRTH_DATE is not null").count())
    assert dates[0] == dates[1] > 0


def test_only_tidied_reports_differ(spark):
    rows = curated_structured_diff_job(spark, data_dir("odd")).collect()
    assert rows and {r["local_table"] for r in rows} == {"report"}
    assert {(r["difference"], tuple(r["columns"] or ())) for r in rows} == {
        ("changed", ("agency_id",)), ("only_structured", ())}


def definition(name: str, *tables: dict, **more) -> str:
    return json.dumps({"id": "1", "name": name, "version": "1.0", "tables": list(tables), **more})


def view(name: str, sql: str = "select AGY_LOC_ID from nomis.agency_locations", **more) -> dict:
    return {"name": name, "version": "1.0", "primaryKey": "AGY_LOC_ID",
            "transform": {"viewText": sql, "sources": ["nomis.agency_locations"]}, **more}


def test_redeployment_rebuilds_only_what_was_edited(spark):
    old = spark.createDataFrame([
        ("a", definition("d", view("same"), view("edited"), view("dropped"))), ("b", definition("gone", view("t"))),
        ("c", definition("broken", view("t")))], "location string, content string")
    edits = spark.createDataFrame([
        ("a", json.dumps(json.loads(definition("d", view("edited", note=1), view("same"), version="2.0")), indent=2)),
        ("b", None), ("c", definition("broken", view("t"), version="one")), ("e", definition("new", view("t")))],
        "location string, content string")
    new = edited_files(old, edits)
    want = {("d", "same", "unchanged"), ("d", "edited", "changed"), ("d", "dropped", "removed"),
            ("gone", "t", "removed"), ("broken", "t", "removed"), ("new", "t", "added")}
    assert {tuple(r) for r in table_actions(old, new).collect()} == want
    _, _, runner = _runner(spark, data_dir("odd"), "test-redeploy")
    rows = redeploy(runner, old, new).collect()
    assert {(r["domain"], r["table_name"], r["status"]) for r in rows if r["status"]} == {
        ("d", "edited", "ok"), ("new", "t", "ok")}
    assert {t.name for t in domain_tables(old) if runner.store.exists(t.store_name)} == {"edited"}
    assert {r["location"] for r in runner.store.read("catalog").collect()} == {"a", "c", "e"}
    assert {r["rule"] for r in runner.store.read("invalid_definitions").collect()} == {"bad_version"}


def test_sample_definitions_redeploy(spark):
    path = data_dir("odd")
    rows = redeploy_domains_job(spark, path).collect()
    assert len({(r["domain"], r["table_name"]) for r in rows}) == len(rows)
    assert {r["status"] for r in rows if r["action"] in ("removed", "unchanged")} <= {None}
    assert all(r["status"] for r in rows if r["action"] in ("added", "changed"))
    assert domain_tables(from_table(spark.read.parquet(f"{path}/domain_files.parquet")))
