"""Named report queries over the published tables, plus ad hoc and parameterized SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Report queries by name; parameters are bound with named markers (:name).
NAMED_QUERIES = {
    "incidents_per_establishment": (
        "SELECT a.AGY_LOC_ID AS id, a.DESCRIPTION AS name, count(r.id) AS incidents "
        "FROM use_of_force.report r JOIN nomis.agency_locations a ON r.agency_id = a.AGY_LOC_ID "
        "GROUP BY a.AGY_LOC_ID, a.DESCRIPTION"),
    "weekly_incidents": (
        "SELECT to_date(date_trunc('week', try_to_timestamp(incident_date))) AS week_start, "
        "count(id) AS incidents FROM use_of_force.report "
        "WHERE try_to_timestamp(incident_date) IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"),
    "incidents_at_establishment": (
        "SELECT r.id, r.incident_date, r.offender_no FROM use_of_force.report r "
        "JOIN nomis.agency_locations a ON r.agency_id = a.AGY_LOC_ID WHERE a.DESCRIPTION = :location"),
    "bookings_per_person": (
        "SELECT o.OFFENDER_ID, count(b.OFFENDER_BOOK_ID) AS bookings FROM nomis.offenders o "
        "LEFT JOIN nomis.offender_bookings b ON b.OFFENDER_ID = o.OFFENDER_ID GROUP BY o.OFFENDER_ID"),
}


def run_query(spark: SparkSession, name_or_sql: str, args: dict | None = None) -> DataFrame:
    """Run a named query, or the text itself as SQL, binding ``args`` as named parameters."""
    sql = NAMED_QUERIES.get(name_or_sql, name_or_sql)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
