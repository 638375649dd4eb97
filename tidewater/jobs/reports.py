"""Reporting jobs over the published local tables (snapshots)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import (
    age_band,
    birth_date,
    format_event_time,
    fractional_age,
    parse_instant,
)
from tidewater.operators import reports as rp
from tidewater.session import use_utc
from tidewater.sources.layout import DataLayout


def _layout(spark: SparkSession, data_dir: str) -> DataLayout:
    use_utc(spark)
    return DataLayout(spark, data_dir)


def _aged(layout: DataLayout) -> DataFrame:
    return rp.aged_incidents_from_sources(
        layout.table("force_reports"), layout.table("offender_bookings"),
        layout.table("offenders"), layout.table("agency_locations"))


def incident_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.incident_table(_layout(spark, data_dir).table("force_reports"))


def establishment_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.establishment_table(_layout(spark, data_dir).table("agency_locations"))


def living_unit_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.living_unit_table(_layout(spark, data_dir).table("internal_locations"))


def demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    return rp.demographics(layout.table("offender_bookings"), layout.table("offenders"))


def age_at_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    return rp.ages_at_incident(layout.table("force_reports"), layout.table("offender_bookings"),
                               layout.table("offenders"))


def age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_at_event_job(spark, data_dir).select("id", "age", age_band("age").alias("band"))


def fractional_age_job(spark: SparkSession, data_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    people = _layout(spark, data_dir).table("offenders")
    born = birth_date("BIRTH_DATE")
    return people.select("OFFENDER_ID", born.alias("birth_date"),
                         fractional_age(born, F.lit(dt.date.fromisoformat(as_of))).alias("age_years"))


def format_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = _layout(spark, data_dir).table("force_reports")
    return reports.select("id", format_event_time(parse_instant("incident_date")).alias("shown"))


def aged_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aged(_layout(spark, data_dir))


def filter_report_job(spark: SparkSession, data_dir: str, start: str = "", end: str = "",
                      location: str = "", incident_type: str = "") -> DataFrame:
    return rp.filter_report(_aged(_layout(spark, data_dir)), start, end, location, incident_type)


def incident_listing_job(spark: SparkSession, data_dir: str, start: str = "", end: str = "",
                         location: str = "", incident_type: str = "") -> DataFrame:
    return rp.incident_listing(_aged(_layout(spark, data_dir)), start, end, location, incident_type)


def lookup_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.lookup_values(_layout(spark, data_dir).table("agency_locations"),
                            "AGY_LOC_ID", "DESCRIPTION")


def weekly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.weekly_counts(rp.incident_table(_layout(spark, data_dir).table("force_reports")))


def band_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.band_histogram(_aged(_layout(spark, data_dir)))


def period_change_job(spark: SparkSession, data_dir: str, period: str = "week",
                      start: str = "", end: str = "", location: str = "",
                      incident_type: str = "") -> DataFrame:
    """Newest period's count and percent change; filters, when given, apply to aged incidents."""
    layout = _layout(spark, data_dir)
    if start or end or location or incident_type:
        incidents = rp.filter_report(_aged(layout), start, end, location, incident_type)
    else:
        incidents = rp.incident_table(layout.table("force_reports"))
    return rp.period_change(incidents, period)


def incident_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents = rp.incident_table(_layout(spark, data_dir).table("force_reports"))
    return rp.period_changes(incidents)


def unmatched_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, data_dir)
    return rp.unmatched_incidents(layout.table("force_reports"), layout.table("offender_bookings"),
                                  layout.table("offenders"), layout.table("agency_locations"))


def incidents_by_establishment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aged incidents and distinct people per establishment."""
    return rp.incidents_by_establishment(_aged(_layout(spark, data_dir)))


def cell_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active bookings per living unit against its capacity."""
    layout = _layout(spark, data_dir)
    return rp.cell_occupancy(layout.table("internal_locations"), layout.table("offender_bookings"))


def stale_recorded_ages_job(spark: SparkSession, data_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """People whose recorded age no longer matches their birth date."""
    return rp.stale_recorded_ages(_layout(spark, data_dir).table("offenders"), dt.date.fromisoformat(as_of))


def force_used_by_establishment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned force, restraint, drawn batons and recordings per establishment, from the report forms."""
    layout = DataLayout(spark, data_dir)
    return rp.force_used_by_establishment(layout.table("force_reports"), layout.table("agency_locations"))
