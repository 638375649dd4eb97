"""Reference SQL (DuckDB dialect) for current state: snapshots plus the whole
stream table, newest event per key winning."""

from tidewater.jobs.changes_sql import KEYED_EVENTS
from tidewater.jobs.reports_sql import _BAND, _BIRTH, _INSTANT

_WINNERS = f"""
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY local_table, key
        ORDER BY event_time DESC NULLS LAST, seq_order DESC) AS rn
    FROM ({KEYED_EVENTS}) WHERE key IS NOT NULL) WHERE rn = 1
)"""

# Snapshot keys per local table, as text.
_SNAPSHOT_KEYS = """
snapshot_keys AS (
  SELECT 'offenders' AS local_table, CAST(OFFENDER_ID AS VARCHAR) AS key FROM offenders
  UNION ALL SELECT 'offender_bookings', CAST(OFFENDER_BOOK_ID AS VARCHAR) FROM offender_bookings
  UNION ALL SELECT 'agency_locations', AGY_LOC_ID FROM agency_locations
  UNION ALL SELECT 'agency_internal_locations', CAST(INTERNAL_LOCATION_ID AS VARCHAR) FROM internal_locations
  UNION ALL SELECT 'report', CAST(id AS VARCHAR) FROM force_reports
)"""

LIVE_KEYS_AFTER_BATCH = f"""
WITH {_WINNERS}, {_SNAPSHOT_KEYS}
SELECT coalesce(w.local_table, s.local_table) AS local_table, coalesce(w.key, s.key) AS key,
       w.event_time AS version_time, w.operation
FROM snapshot_keys s FULL JOIN winners w ON s.local_table = w.local_table AND s.key = w.key
WHERE w.operation IS DISTINCT FROM 'delete'
"""


def _long(field: str) -> str:
    """A declared long column read from the payload: JSON integers only."""
    return (f"CASE WHEN json_type(doc, '$.data.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(doc, '$.data.{field}') AS BIGINT) END")


def _text(field: str) -> str:
    return f"json_extract_string(doc, '$.data.{field}')"


def _current(name: str, snapshot: str, key: str, columns: dict[str, str]) -> str:
    kept = ", ".join(columns)
    changed = ", ".join(
        (f"TRY_CAST(key AS BIGINT) AS {c}" if c == key and kind == "long"
         else f"key AS {c}" if c == key
         else f"{_long(c) if kind == 'long' else _text(c)} AS {c}")
        for c, kind in columns.items())
    return f"""{name} AS (
  SELECT {kept} FROM {snapshot}
  WHERE CAST({key} AS VARCHAR) NOT IN (SELECT key FROM winners WHERE local_table = '{name}')
  UNION ALL
  SELECT {changed} FROM winners WHERE local_table = '{name}' AND operation <> 'delete'
)"""


INCIDENTS_PER_BAND_FROM_CHANGES = f"""
WITH {_WINNERS},
{_current('report', 'force_reports', 'id',
          {'id': 'long', 'agency_id': 'text', 'booking_id': 'long', 'incident_date': 'text'})},
{_current('offender_bookings', 'offender_bookings', 'OFFENDER_BOOK_ID',
          {'OFFENDER_BOOK_ID': 'long', 'OFFENDER_ID': 'long'})},
{_current('offenders', 'offenders', 'OFFENDER_ID', {'OFFENDER_ID': 'long', 'BIRTH_DATE': 'text'})},
{_current('agency_locations', 'agency_locations', 'AGY_LOC_ID',
          {'AGY_LOC_ID': 'text', 'DESCRIPTION': 'text'})},
aged AS (
  SELECT CAST(year({_INSTANT.format(c='r.incident_date')}) - year({_BIRTH.format(c='o.BIRTH_DATE')})
              AS INTEGER) AS age
  FROM report r JOIN offender_bookings b ON r.booking_id = b.OFFENDER_BOOK_ID
  JOIN offenders o ON b.OFFENDER_ID = o.OFFENDER_ID
  JOIN agency_locations a ON r.agency_id = a.AGY_LOC_ID
),
bands(band, band_order) AS (VALUES ('Under 21', 1), ('21-25', 2), ('26-30', 3), ('31-35', 4),
  ('36-40', 5), ('41-45', 6), ('46-50', 7), ('51-55', 8), ('56-60', 9), ('61-65', 10), ('66-70', 11),
  ('Over 70', 12)),
counted AS (SELECT {_BAND.format(a='age')} AS band, count(*) AS n FROM aged GROUP BY 1)
SELECT b.band, CAST(b.band_order AS INTEGER) AS band_order, coalesce(c.n, 0) AS incidents
FROM bands b LEFT JOIN counted c ON c.band = b.band
UNION ALL
SELECT NULL, 13, n FROM counted WHERE band IS NULL
"""

# A version's state is its place as text, or null once the booking is deleted.
BOOKING_PLACES_OVER_TIME = f"""
WITH versions AS (
  SELECT OFFENDER_BOOK_ID AS id, AGY_LOC_ID AS agency, LIVING_UNIT_ID AS unit, NULL::TIMESTAMP AS since,
         '' AS seq_order, 'load' AS operation
  FROM offender_bookings
  UNION ALL
  SELECT TRY_CAST(key AS BIGINT), {_text('AGY_LOC_ID')}, {_long('LIVING_UNIT_ID')}, event_time, seq_order, operation
  FROM ({KEYED_EVENTS})
  WHERE local_table = 'offender_bookings' AND TRY_CAST(key AS BIGINT) IS NOT NULL AND event_time IS NOT NULL
), last_at_a_time AS (
  SELECT *, CASE WHEN operation <> 'delete' THEN json_array(agency, unit)::VARCHAR END AS state FROM (
    SELECT *, row_number() OVER (PARTITION BY id, since ORDER BY seq_order DESC) AS n FROM versions) WHERE n = 1
), moves AS (
  SELECT * FROM (
    SELECT *, lag(state) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS earlier FROM last_at_a_time)
  WHERE state IS DISTINCT FROM earlier
), periods AS (
  SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS valid_to FROM moves
)
SELECT id, agency, unit, since AS valid_from, valid_to FROM periods WHERE state IS NOT NULL
"""

VALUES_KEPT_BY_CASTS = f"""
WITH {_WINNERS},
{_current('report', 'force_reports', 'id', {'id': 'long', 'incident_date': 'text'})},
{_current('offender_bookings', 'offender_bookings', 'OFFENDER_BOOK_ID',
          {'OFFENDER_BOOK_ID': 'long', 'BOOKING_BEGIN_DATE': 'text', 'BOOKING_END_DATE': 'text'})},
{_current('offenders', 'offenders', 'OFFENDER_ID', {'OFFENDER_ID': 'long', 'BIRTH_DATE': 'text'})},
cells AS (
  SELECT 'offenders' AS local_table, 'BIRTH_DATE' AS column_name, BIRTH_DATE AS given,
         CAST({_BIRTH.format(c='BIRTH_DATE')} AS TIMESTAMP) AS value FROM offenders
  UNION ALL SELECT 'offender_bookings', 'BOOKING_BEGIN_DATE', BOOKING_BEGIN_DATE,
         {_INSTANT.format(c='BOOKING_BEGIN_DATE')} FROM offender_bookings
  UNION ALL SELECT 'offender_bookings', 'BOOKING_END_DATE', BOOKING_END_DATE,
         {_INSTANT.format(c='BOOKING_END_DATE')} FROM offender_bookings
  UNION ALL SELECT 'report', 'incident_date', incident_date, {_INSTANT.format(c='incident_date')} FROM report
)
SELECT local_table, column_name, count(*) AS live_rows, count(value) AS filled,
       count(*) FILTER (given IS NOT NULL AND value IS NULL) AS unreadable, min(value) AS earliest, max(value) AS latest
FROM cells GROUP BY local_table, column_name
"""
