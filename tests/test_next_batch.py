"""Jobs over a second batch of changes, and reports over small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_rows, data_dir, duck
from tidewater.jobs import changes_sql
from tidewater.jobs.changes import onboard_source_job
from tidewater.jobs.domains import domain_refresh_lag_job
from tidewater.operators.reports import statement_completion
from tidewater.plans.domains import changed_keys

# The newest event of each alert, unless it is a delete.
LIVE_ALERTS = f"""
WITH events AS (
  SELECT *, json_extract_string(doc, '$.data.ALERT_ID') AS alert FROM ({changes_sql.DECODED_RECORDS})
  WHERE record_type = 'data' AND lower(table_name) = 'offender_alerts'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alert ORDER BY event_time DESC, lpad(sequence_number, 64, '0') DESC) AS n
  FROM events WHERE alert IS NOT NULL
)
SELECT CAST(alert AS BIGINT), CAST(json_extract_string(doc, '$.data.OFFENDER_BOOK_ID') AS BIGINT),
       json_extract_string(doc, '$.data.ALERT_CODE'), json_extract_string(doc, '$.data.ALERT_DATE')
FROM ranked WHERE n = 1 AND operation != 'delete'
"""


def both_batches(folder: str):
    """The tables with the records of both batches under ``cdc_records``."""
    con = duck(folder)
    con.execute(f"""CREATE OR REPLACE VIEW cdc_records AS
        SELECT * FROM read_parquet('{folder}/cdc_records.parquet')
        UNION ALL BY NAME SELECT * FROM read_parquet('{folder}/cdc_next_records.parquet')""")
    return con


def test_table_registered_late_holds_all_earlier_events(spark):
    folder = data_dir("odd")
    assert_same_rows(onboard_source_job(spark, folder), both_batches(folder), LIVE_ALERTS)


def test_refresh_lag_is_the_gap_between_the_batches(spark):
    folder = data_dir("odd")
    newest = f"SELECT max(event_time) FROM ({changes_sql.KEYED_EVENTS}) WHERE key IS NOT NULL AND local_table = "
    first = duck(folder).execute(newest + "'agency_locations'").fetchone()[0]
    last = both_batches(folder).execute(newest + "'agency_locations'").fetchone()[0]
    lag = {r["table_name"]: r["lag_seconds"] for r in domain_refresh_lag_job(spark, folder).collect()}
    assert abs(lag["establishment"] - (last - first).total_seconds()) < 1e-6
    assert lag["unrelated_view"] is None


def test_changed_keys_compare_rows_as_bags(spark):
    schema = "id bigint, note string"
    before = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "x"), (3, "x"), (4, "p"), (4, "q"), (5, "gone"), (None, "n")], schema)
    after = spark.createDataFrame(
        [(1, "b"), (2, None), (3, "x"), (4, "q"), (4, "p"), (6, "new"), (None, "m")], schema)
    found = {tuple(r) for r in changed_keys(before, after, "id").collect()}
    assert found == {("1", "changed"), ("3", "changed"), ("5", "removed"), ("6", "added")}


def test_statements_are_counted_per_report(spark):
    reports = spark.createDataFrame([(1, "AAAI"), (2, None)], "id bigint, agency_id string")
    # Statements made up for the test; report 9 does not exist.
    statements = spark.createDataFrame(
        [(1, "SUBMITTED", "2025-01-01T00:00:00Z"), (1, "PENDING", "2025-12-31T23:59:59.999999Z"),
         (1, "PENDING", "2026-01-01T00:00:00Z"), (1, "PENDING", "soon"), (1, "pending", None),
         (1, None, None), (9, "PENDING", None)], "report_id bigint, statement_status string, overdue_date string")
    as_of = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    found = {tuple(r) for r in statement_completion(reports, statements, as_of).collect()}
    assert found == {(1, "AAAI", 6, 1, 3, 1), (2, None, 0, 0, 0, 0)}
