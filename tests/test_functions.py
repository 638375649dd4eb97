"""Scalar functions and small reports on hand-built edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import (
    age_at_event,
    age_band,
    birth_date,
    completed_years,
    format_event_time,
    fractional_age,
    parse_instant,
)
from tidewater.operators import reports as rp


def one(spark, column, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(column(F.col("v"))).collect()[0][0]


def test_instants_and_birth_dates(spark):
    assert one(spark, parse_instant, "2026-01-05T02:45:48.846596123Z") == dt.datetime(2026, 1, 5, 2, 45, 48, 846596)
    assert one(spark, parse_instant, "2026-01-05 02:45:48") == dt.datetime(2026, 1, 5, 2, 45, 48)
    assert one(spark, parse_instant, "2026-01-05T02:45:48Z") == dt.datetime(2026, 1, 5, 2, 45, 48)
    for bad in ("2026-01-05", "garbage", "2026-02-30T00:00:00Z", None):
        assert one(spark, parse_instant, bad) is None
    assert one(spark, birth_date, "1899-12-31T00:00:00Z") == dt.date(1899, 12, 31)
    assert one(spark, birth_date, "2027-02-30T00:00:00Z") is None


def test_age_counts_year_boundaries_and_completed_years(spark):
    frame = spark.createDataFrame([(dt.date(2000, 12, 31), dt.datetime(2021, 1, 1, 0, 0))], "b date, e timestamp")
    row = frame.select(age_at_event("b", "e").alias("a"), completed_years("b", "e").alias("c")).collect()[0]
    assert (row["a"], row["c"]) == (21, 20)


def test_band_edges(spark):
    ages = [-1, 0, 20, 21, 25, 26, 70, 71, 200, 201, None]
    frame = spark.createDataFrame([(a,) for a in ages], "a int")
    got = [r[0] for r in frame.select(age_band("a")).collect()]
    assert got == [None, "Under 21", "Under 21", "21-25", "21-25", "26-30", "66-70", "Over 70",
                   "Over 70", None, None]
    hist = {r["band_order"]: (r["band"], r["incidents"]) for r in
            rp.band_histogram(frame.withColumnRenamed("a", "age_at_incident")).collect()}
    assert len(hist) == 13 and hist[13] == (None, 3) and hist[1] == ("Under 21", 2)
    assert hist[3] == ("26-30", 1) and hist[5] == ("36-40", 0)
    none = rp.band_histogram(frame.where("a = 0").withColumnRenamed("a", "age_at_incident"))
    assert none.count() == 12


def test_fractional_age_and_display_time(spark):
    frame = spark.createDataFrame([(dt.date(2000, 1, 31), dt.date(2001, 2, 28)),
                                   (dt.date(2000, 3, 15), dt.date(2001, 3, 15)),
                                   (dt.date(2030, 1, 1), dt.date(2026, 1, 1))], "b date, d date")
    ages = [round(r[0], 9) for r in frame.select(fractional_age("b", "d")).collect()]
    assert ages == [round(13 / 12, 9), 1.0, -4.0]
    shown = one(spark, lambda c: format_event_time(c), dt.datetime(2026, 3, 7, 9, 5, 59, 999999), "timestamp")
    assert shown == "07-03-2026   09:05"


def aged(spark, rows):
    return spark.createDataFrame(rows, "id bigint, type string, incident_date timestamp, location string, age_at_incident int")


def test_filter_ends_weeks_and_period_change(spark):
    rows = [(1, "use_of_force", dt.datetime(2026, 3, 1, 23, 59), "A", 30),   # a Sunday
            (2, "use_of_force", dt.datetime(2026, 3, 2, 0, 0), "A", 30),     # the next Monday
            (3, "use_of_force", dt.datetime(2026, 3, 31, 12, 0), "B", 40),
            (4, "use_of_force", None, "A", 50),
            (5, "other", dt.datetime(2026, 3, 16, 8, 0), "A", 60)]
    frame = aged(spark, rows)
    kept = rp.filter_report(frame, "01/03/2026", "31/03/2026")
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3, 5]
    assert [r["id"] for r in rp.filter_report(frame, "02/03/2026", "02/03/2026").collect()] == [2]
    assert [r["id"] for r in rp.filter_report(frame, location="B").collect()] == [3]
    assert [r["id"] for r in rp.filter_report(frame, incident_type="other").collect()] == [5]
    weeks = [(r["week_start"], r["incidents"]) for r in rp.weekly_counts(frame).collect()]
    assert weeks == [(dt.date(2026, 3, 30), 1), (dt.date(2026, 3, 16), 1),
                     (dt.date(2026, 3, 2), 1), (dt.date(2026, 2, 23), 1)]
    week = rp.period_change(frame, "week").collect()[0]
    assert (week["count"], week["pct_change"]) == (1, 0.0)
    months = aged(spark, [(i, "use_of_force", t, "A", 30) for i, t in enumerate(
        [dt.datetime(2026, 1, 10)] * 2 + [dt.datetime(2026, 3, 5)] * 3)])
    month = rp.period_change(months, "month").collect()[0]
    assert (month["label"], month["count"], month["pct_change"]) == ("month", 3, 50.0)
    empty = rp.period_change(frame.where("id < 0"), "day").collect()[0]
    assert (empty["count"], empty["pct_change"]) == (0, 0.0)
    gap = rp.period_change(frame.where("id in (1, 2, 3)"), "day").collect()[0]
    assert (gap["count"], gap["pct_change"]) == (1, 0.0)
    stats = {r["label"]: r["count"] for r in rp.period_changes(frame).collect()}
    assert list(stats) == ["day", "week", "month", "quarter", "year"]
