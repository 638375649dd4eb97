"""What was in force at a time, and daily counts, against plain Python over each booking's versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.jobs.state import _setup, _table_changes, daily_population_job, incident_living_units_job
from tidewater.operators.history import in_force
from tidewater.operators.merge import winners_as_rows


@pytest.fixture(scope="module")
def versions(spark):
    """Per booking: (time, row or None if deleted), oldest first; the snapshot row has no time."""
    layout, registry = _setup(spark, data_dir("odd"))
    keyed, entry = _table_changes(layout, registry, "offender_bookings")
    found = {}
    for r in layout.snapshot("offender_bookings").collect():
        found.setdefault(r.OFFENDER_BOOK_ID, {})[None] = ("", r.AGY_LOC_ID, r.LIVING_UNIT_ID, r.ACTIVE_FLAG)
    events = winners_as_rows(keyed.where("event_time is not null"), entry.schema, entry.key_column)
    for r in events.collect():
        state = (r._version_order, *((None,) * 3 if r._deleted else (r.AGY_LOC_ID, r.LIVING_UNIT_ID, r.ACTIVE_FLAG)))
        known = found.setdefault(r.OFFENDER_BOOK_ID, {})
        if r._version_time not in known or known[r._version_time][0] < state[0]:
            known[r._version_time] = state
    return {k: sorted(((t, v[1:]) for t, v in known.items()), key=lambda x: (x[0] is not None, x[0] or 0))
            for k, known in found.items()}


def at(versions, booking, time, inclusive):
    """The state in force at a time."""
    state = None
    for begun, now in versions.get(booking, []):
        if begun is None or begun < time or (inclusive and begun == time):
            state = now
    return state or (None, None, None)


def test_incidents_are_placed_where_the_booking_was(spark, versions):
    units = {r.INTERNAL_LOCATION_ID: r.DESCRIPTION for r in spark.read.parquet(
        data_dir("odd") + "/internal_locations.parquet").collect()}
    found = incident_living_units_job(spark, data_dir("odd")).collect()
    assert len(found) == spark.read.parquet(data_dir("odd") + "/force_reports.parquet").count()
    for r in found:
        place = at(versions, r.booking_id, r.incident_date, True)[:2] if r.incident_date else (None, None)
        assert (r.establishment_id, r.living_unit_id, r.living_unit) == (*place, units.get(place[1])), r


def test_population_equals_a_count_of_every_day(spark, versions):
    first, last = dt.date(2026, 2, 1), dt.date(2026, 2, 20)
    places = []
    for n in range(-1, (last - first).days + 1):
        midnight = dt.datetime.combine(first + dt.timedelta(days=n + 1), dt.time())
        states = {b: at(versions, b, midnight, False) for b in versions}
        places.append({b: s[0] for b, s in states.items() if s[2] == "Y" and s[0] is not None})
    wanted = set()
    for n, (before, now) in enumerate(zip(places, places[1:])):
        held, was = Counter(now.values()), Counter(before.values())
        for place in held | was:
            arrived = sum(p == place and before.get(b) != p for b, p in now.items())
            departed = sum(p == place and now.get(b) != p for b, p in before.items())
            wanted.add((first + dt.timedelta(days=n), place, held[place], arrived, departed))
    found = daily_population_job(spark, data_dir("odd"), first, last).collect()
    assert set(map(tuple, found)) == wanted and len(found) == len(wanted)


def test_a_hot_key_is_spread_and_events_without_time_are_kept(spark):
    start = dt.datetime(2026, 1, 1)
    hours = [start + dt.timedelta(hours=n) for n in range(400)]
    periods = spark.createDataFrame(
        [(1, None, hours[0], "first")] + [(1, hours[n], hours[n + 1] if n % 3 else hours[n] + dt.timedelta(minutes=10), f"p{n}")
                                          for n in range(399)] + [(2, hours[5], None, "open")],
        "k long, valid_from timestamp, valid_to timestamp, place string")
    asked = [(n, 1, h + dt.timedelta(minutes=30)) for n, h in enumerate(hours)]
    asked += [(900, 1, start - dt.timedelta(days=9)), (901, 2, hours[5]), (902, 2, hours[4]), (903, 3, start),
              (904, 1, None), (905, None, start), (906, None, None)]
    events = spark.createDataFrame(asked, "id long, k long, time timestamp")
    found = {r.id: r.place for r in in_force(events, "k", "time", periods, ["place"], 7).collect()}
    wanted = {n: f"p{n}" if n % 3 and n < 399 else None for n in range(400)}
    assert found == wanted | {900: "first", 901: "open", 902: None, 903: None, 904: None, 905: None, 906: None}
    assert events.where(F.lit(False)).transform(lambda e: in_force(e, "k", "time", periods, ["place"])).count() == 0
