"""Incident reporting: domain-shaped frames, aged incidents, filters and counts.

The reports read incidents (use-of-force reports), bookings, people and
establishments.  Joins are plain equi-joins; the establishment list is small
and adaptive execution broadcasts it, while the booking join can be skewed
(one booking may carry many incidents) and is split by the skew-join rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import (
    AGE_BANDS,
    age_at_event,
    age_band,
    completed_years,
    birth_date,
    format_event_time,
    parse_instant,
)

INCIDENT_TYPE = "use_of_force"
PERIODS = ("day", "week", "month", "quarter", "year")


def incident_table(reports: DataFrame, incident_type: str = INCIDENT_TYPE) -> DataFrame:
    """Incidents from use-of-force reports, with the incident time parsed."""
    return reports.select(
        F.col("id"), F.lit(incident_type).alias("type"),
        parse_instant("incident_date").alias("incident_date"),
        "agency_id", "offender_no", "booking_id")


def establishment_table(locations: DataFrame) -> DataFrame:
    """Establishments as id and name."""
    return locations.select(F.col("AGY_LOC_ID").alias("id"), F.col("DESCRIPTION").alias("name"))


def living_unit_table(internal_locations: DataFrame) -> DataFrame:
    """Living units with code, establishment and name."""
    return internal_locations.select(
        F.col("INTERNAL_LOCATION_ID").alias("id"),
        F.col("INTERNAL_LOCATION_CODE").alias("code"),
        F.col("AGY_LOC_ID").alias("establishment_id"),
        F.col("DESCRIPTION").alias("name"))


def demographics(bookings: DataFrame, people: DataFrame) -> DataFrame:
    """Each booking joined to its person; bookings without a person are absent."""
    b = bookings.select("OFFENDER_BOOK_ID", "OFFENDER_ID", "LIVING_UNIT_ID")
    p = people.select("OFFENDER_ID", "BIRTH_DATE", "FIRST_NAME", "LAST_NAME", "OFFENDER_ID_DISPLAY")
    return b.join(p, "OFFENDER_ID", "inner").select(
        F.col("OFFENDER_BOOK_ID").alias("id"),
        F.col("BIRTH_DATE").alias("birth_date"),
        F.col("LIVING_UNIT_ID").alias("living_unit_id"),
        F.col("FIRST_NAME").alias("first_name"),
        F.col("LAST_NAME").alias("last_name"),
        F.col("OFFENDER_ID_DISPLAY").alias("offender_no"))


def ages_at_incident(reports: DataFrame, bookings: DataFrame, people: DataFrame,
                     completed: bool = False) -> DataFrame:
    """Age of each incident's person at the incident, for reports with a known person.

    By default the age counts calendar-year boundaries crossed (the reporting
    definition); ``completed=True`` gives whole years lived instead.
    """
    demo = demographics(bookings, people).select(
        F.col("id").alias("booking_id"), birth_date("birth_date").alias("birth_date"))
    incidents = reports.select("id", "booking_id", parse_instant("incident_date").alias("incident_date"))
    joined = incidents.join(demo, "booking_id", "inner")
    age = (completed_years if completed else age_at_event)("birth_date", "incident_date")
    return joined.select("id", "booking_id", "birth_date", "incident_date", age.alias("age"))


def aged_incidents(incidents: DataFrame, demographics_table: DataFrame,
                   establishments: DataFrame) -> DataFrame:
    """Incidents with their establishment name and the person's age at the incident.

    Inner joins on booking and on agency (exact text); incidents without all
    matches are absent.  living_unit is always null.
    """
    demo = demographics_table.select(F.col("id").alias("_booking"),
                                     birth_date("birth_date").alias("_birth"))
    est = establishments.select(F.col("id").alias("_agency"), F.col("name").alias("location"))
    joined = (incidents
              .join(demo, incidents["booking_id"] == demo["_booking"], "inner")
              .join(est, incidents["agency_id"] == est["_agency"], "inner"))
    return joined.select(
        "id", "type", "incident_date", "agency_id", "offender_no", "booking_id",
        F.lit(None).cast("string").alias("living_unit"), "location",
        age_at_event("_birth", "incident_date").alias("age_at_incident"))


def aged_incidents_from_sources(reports: DataFrame, bookings: DataFrame, people: DataFrame,
                                locations: DataFrame) -> DataFrame:
    return aged_incidents(incident_table(reports), demographics(bookings, people),
                          establishment_table(locations))


def banded(aged: DataFrame) -> DataFrame:
    """Aged incidents with their age category."""
    return aged.withColumn("age_category", age_band("age_at_incident"))


def _parse_day(text: str | None, default: dt.date) -> dt.date:
    if not text:
        return default
    return dt.datetime.strptime(text, "%d/%m/%Y").date()


def filter_report(aged: DataFrame, start: str = "", end: str = "", location: str = "",
                  incident_type: str = "") -> DataFrame:
    """Incidents whose UTC calendar date lies in [start, end] ('dd/MM/yyyy').

    Empty bounds mean 01/01/0001 and 31/12/9999; null dates never match.
    Location and type, when given, must match exactly.
    """
    first = _parse_day(start, dt.date(1, 1, 1))
    last = _parse_day(end, dt.date(9999, 12, 31))
    day = F.to_date("incident_date")
    cond = day.between(F.to_date(F.lit(first.isoformat())), F.to_date(F.lit(last.isoformat())))
    if location:
        cond = cond & (F.col("location") == location)
    if incident_type:
        cond = cond & (F.col("type") == incident_type)
    return aged.where(cond)


def incident_listing(aged: DataFrame, start: str = "", end: str = "", location: str = "",
                     incident_type: str = "") -> DataFrame:
    """Filtered incidents for display, newest first, then by id."""
    kept = filter_report(aged, start, end, location, incident_type)
    return (kept.orderBy(F.col("incident_date").desc_nulls_last(), F.col("id").asc())
            .select("id", format_event_time("incident_date").alias("shown"), "type",
                    "offender_no", "location", "age_at_incident",
                    age_band("age_at_incident").alias("age_category")))


def lookup_values(frame: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(id, name) pairs ordered by name (code point order, nulls last), then id."""
    return (frame.select(F.col(id_col).alias("id"), F.col(name_col).alias("name"))
            .orderBy(F.col("name").asc_nulls_last(), F.col("id").asc_nulls_last()))


def weekly_counts(incidents: DataFrame, time_col: str = "incident_date",
                  id_col: str = "id") -> DataFrame:
    """Non-null ids per Monday-based week (UTC), newest week first; empty weeks absent."""
    timed = incidents.where(F.col(time_col).isNotNull())
    return (timed.groupBy(F.to_date(F.date_trunc("week", time_col)).alias("week_start"))
            .agg(F.count(id_col).alias("incidents"))
            .orderBy(F.col("week_start").desc()))


def band_histogram(aged: DataFrame, age_col: str = "age_at_incident") -> DataFrame:
    """Rows per age band: every band (zero-filled), plus a null band when present.

    One pass with a conditional count per band (partial aggregation, a single
    tiny exchange), then the counts are unpivoted into rows.
    """
    band = age_band(age_col)
    sums = [F.count(F.when(band == label, 1)).alias(f"b{i}")
            for i, (label, _, _) in enumerate(AGE_BANDS, start=1)]
    sums.append(F.count(F.when(band.isNull(), 1)).alias(f"b{len(AGE_BANDS) + 1}"))
    totals = aged.agg(*sums)
    entries = [F.struct(F.lit(label).alias("band"), F.lit(i).alias("band_order"),
                        F.col(f"b{i}").alias("incidents"))
               for i, (label, _, _) in enumerate(AGE_BANDS, start=1)]
    n = len(AGE_BANDS) + 1
    entries.append(F.struct(F.lit(None).cast("string").alias("band"), F.lit(n).alias("band_order"),
                            F.col(f"b{n}").alias("incidents")))
    rows = totals.select(F.inline(F.array(*entries)))
    return rows.where((F.col("band_order") < n) | (F.col("incidents") > 0)).select(
        "band", F.col("band_order").cast("int"), F.col("incidents").cast("long"))


def _period_start(period: str, ts: str) -> F.Column:
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; use one of {PERIODS}")
    return F.date_trunc(period, ts)


def period_counts(incidents: DataFrame, periods: tuple[str, ...] = PERIODS,
                  time_col: str = "incident_date") -> DataFrame:
    """Incident counts per (label, period start) for several period lengths in one scan."""
    timed = incidents.where(F.col(time_col).isNotNull())
    starts = F.array(*[F.struct(F.lit(p).alias("label"), _period_start(p, time_col).alias("start"))
                       for p in periods])
    return (timed.select(F.explode(starts).alias("p"))
            .groupBy("p.label", "p.start").agg(F.count(F.lit(1)).alias("n")))


def period_changes(incidents: DataFrame, periods: tuple[str, ...] = PERIODS,
                   time_col: str = "incident_date") -> DataFrame:
    """Per period label: newest non-empty period's count and its percent change.

    The change compares with the next older non-empty period, adjacent or not.
    One period gives (count, 0); none gives (0, 0).  The counts per period are
    few (one per calendar period), so ranking them is cheap.
    """
    counts = period_counts(incidents, periods, time_col)
    w = Window.partitionBy("label").orderBy(F.col("start").desc())
    ranked = counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    top = ranked.groupBy("label").agg(
        F.max(F.when(F.col("rn") == 1, F.col("n"))).alias("newest"),
        F.max(F.when(F.col("rn") == 2, F.col("n"))).alias("previous"))
    spark = incidents.sparkSession
    labels = spark.createDataFrame([(p, i) for i, p in enumerate(periods)], "label string, _pos int")
    joined = labels.join(F.broadcast(top), "label", "left")
    newest = F.coalesce(F.col("newest"), F.lit(0)).cast("long")
    pct = (F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(0.0))
           .otherwise((F.col("newest") - F.col("previous")) * F.lit(100.0) / F.col("previous")))
    return joined.orderBy("_pos").select("label", newest.alias("count"), pct.alias("pct_change"))


def period_change(incidents: DataFrame, period: str = "week",
                  time_col: str = "incident_date") -> DataFrame:
    """One row: the newest period's count and its percent change (see period_changes)."""
    return period_changes(incidents, (period,), time_col)


def unmatched_incidents(reports: DataFrame, bookings: DataFrame, people: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Reports missing from the aged-incident view, with the first reason."""
    b = bookings.select(F.col("OFFENDER_BOOK_ID").alias("_bk"), F.col("OFFENDER_ID").alias("_pid"))
    p = people.select(F.col("OFFENDER_ID").alias("_person"))
    loc = locations.select(F.col("AGY_LOC_ID").alias("_agency"))
    r = reports.select("id", "booking_id", "agency_id")
    joined = (r.join(b, r["booking_id"] == b["_bk"], "left")
              .join(p, F.col("_pid") == p["_person"], "left")
              .join(loc, r["agency_id"] == loc["_agency"], "left"))
    reason = (F.when(F.col("_bk").isNull(), "no_booking")
              .when(F.col("_person").isNull(), "no_person")
              .when(F.col("_agency").isNull(), "no_establishment"))
    return (joined.select("id", "booking_id", "agency_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def incidents_by_establishment(aged: DataFrame) -> DataFrame:
    """Aged incidents per establishment: incidents and distinct people (person numbers)."""
    return (aged.groupBy(F.col("agency_id").alias("establishment_id"), "location")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_distinct("offender_no").alias("people")))


def cell_occupancy(internal_locations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Active bookings living in each unit against its capacity.

    Bookings are counted per unit first (partial aggregation), so a unit with
    very many bookings never concentrates rows in one task before the join.
    """
    occupants = (bookings.where(F.col("ACTIVE_FLAG") == "Y")
                 .where(F.col("LIVING_UNIT_ID").isNotNull())
                 .groupBy(F.col("LIVING_UNIT_ID").alias("_unit"))
                 .agg(F.count(F.lit(1)).alias("occupants")))
    units = internal_locations.select(
        F.col("INTERNAL_LOCATION_ID").alias("id"), F.col("AGY_LOC_ID").alias("establishment_id"),
        F.col("DESCRIPTION").alias("name"), F.col("CAPACITY").alias("capacity"))
    joined = units.join(occupants, units["id"] == occupants["_unit"], "left")
    count = F.coalesce(F.col("occupants"), F.lit(0)).cast("long")
    return joined.select("id", "establishment_id", "name", "capacity", count.alias("occupants"),
                         (F.col("capacity").isNotNull() & (count > F.col("capacity"))).alias("over_capacity"))


def stale_recorded_ages(people: DataFrame, as_of: dt.date) -> DataFrame:
    """People whose recorded AGE differs from the completed years at ``as_of``."""
    born = birth_date("BIRTH_DATE")
    day = F.lit(as_of.isoformat()).cast("date")
    before_birthday = ((F.month(day) < F.month(born))
                       | ((F.month(day) == F.month(born)) & (F.dayofmonth(day) < F.dayofmonth(born))))
    completed = (F.year(day) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")
    return (people.select("OFFENDER_ID", F.col("AGE").cast("int").alias("recorded_age"),
                          completed.alias("computed_age"))
            .where(F.col("computed_age").isNotNull() & F.col("recorded_age").isNotNull()
                   & (F.col("recorded_age") != F.col("computed_age"))))


def force_used_by_establishment(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Reports per establishment, and how many tell of planned force, restraint, a baton or a recording.

    The details are read from each report's JSON form.  What a form lacks
    counts as no; only the JSON value ``true`` is a yes, not its text.
    """
    def value(path: str) -> F.Column:
        return F.to_json(F.try_variant_get("form", path, "variant"))

    witnesses = F.size(F.try_variant_get("form", "$.incidentDetails.witnesses", "array<variant>"))
    counted = (reports.select("agency_id", F.try_parse_json("form_response").alias("form"))
               .groupBy("agency_id").agg(
                   F.count(F.lit(1)).alias("reports"),
                   F.count_if(value("$.incidentDetails.plannedUseOfForce") == "true").alias("planned"),
                   F.count_if(value("$.useOfForceDetails.restraint") == "true").alias("restraint"),
                   F.count_if(value("$.useOfForceDetails.batonDrawn") == "true").alias("baton_drawn"),
                   F.count_if(value("$.evidence.cctvRecording") == '"YES"').alias("recorded"),
                   F.sum(F.greatest(F.coalesce(witnesses, F.lit(0)), F.lit(0))).alias("witnesses")))
    places = establishment_table(locations)
    return places.join(counted, places["id"] == counted["agency_id"]).drop("agency_id")


def statement_completion(reports: DataFrame, statements: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Staff statements per report: all, submitted, outstanding, and outstanding past their date."""
    status = F.col("statement_status")
    late = parse_instant("overdue_date") < F.lit(as_of)
    counted = statements.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(status == "SUBMITTED").alias("submitted"),
        F.count_if(status == "PENDING").alias("outstanding"),
        F.count_if((status == "PENDING") & late).alias("overdue"))
    return (reports.select(F.col("id").alias("report_id"), "agency_id")
            .join(counted, "report_id", "left")
            .fillna(0, ["statements", "submitted", "outstanding", "overdue"]))
