"""Reference SQL (DuckDB dialect) stating what the reporting jobs return."""

# ISO-8601 instant (with Z and 0-9 fraction digits, or 'YYYY-MM-DD HH:MM:SS') as a
# UTC timestamp truncated to microseconds; anything else is null.
_INSTANT = r"""CASE WHEN regexp_matches({c},
  '^\d{{4}}-\d{{2}}-\d{{2}}(T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?Z| \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?)$')
  THEN TRY_CAST(replace(regexp_replace(replace({c}, 'Z', ''), '(\.\d{{6}})\d+', '\1'), 'T', ' ') AS TIMESTAMP) END"""

# Calendar date in the first ten characters; impossible dates are null.
_BIRTH = "TRY_CAST(substr({c}, 1, 10) AS DATE)"

INCIDENTS = f"""
SELECT id, 'use_of_force' AS type, {_INSTANT.format(c='incident_date')} AS incident_date,
       agency_id, offender_no, booking_id FROM force_reports
"""

ESTABLISHMENTS = "SELECT AGY_LOC_ID AS id, DESCRIPTION AS name FROM agency_locations"

LIVING_UNITS = """
SELECT INTERNAL_LOCATION_ID AS id, INTERNAL_LOCATION_CODE AS code, AGY_LOC_ID AS establishment_id,
       DESCRIPTION AS name FROM internal_locations
"""

DEMOGRAPHICS = """
SELECT b.OFFENDER_BOOK_ID AS id, o.BIRTH_DATE AS birth_date, b.LIVING_UNIT_ID AS living_unit_id,
       o.FIRST_NAME AS first_name, o.LAST_NAME AS last_name, o.OFFENDER_ID_DISPLAY AS offender_no
FROM offender_bookings b JOIN offenders o ON b.OFFENDER_ID = o.OFFENDER_ID
"""

AGES_AT_INCIDENT = f"""
SELECT r.id, r.booking_id, {_BIRTH.format(c='o.BIRTH_DATE')} AS birth_date,
       {_INSTANT.format(c='r.incident_date')} AS incident_date,
       CAST(year({_INSTANT.format(c='r.incident_date')}) - year({_BIRTH.format(c='o.BIRTH_DATE')}) AS INTEGER) AS age
FROM force_reports r JOIN offender_bookings b ON r.booking_id = b.OFFENDER_BOOK_ID
JOIN offenders o ON b.OFFENDER_ID = o.OFFENDER_ID
"""

# Reporting bands: 0-20, five-year bands 21-25 .. 66-70, 71-200.
_BAND = """CASE
  WHEN {a} BETWEEN 0 AND 20 THEN 'Under 21'
  WHEN {a} BETWEEN 21 AND 25 THEN '21-25' WHEN {a} BETWEEN 26 AND 30 THEN '26-30'
  WHEN {a} BETWEEN 31 AND 35 THEN '31-35' WHEN {a} BETWEEN 36 AND 40 THEN '36-40'
  WHEN {a} BETWEEN 41 AND 45 THEN '41-45' WHEN {a} BETWEEN 46 AND 50 THEN '46-50'
  WHEN {a} BETWEEN 51 AND 55 THEN '51-55' WHEN {a} BETWEEN 56 AND 60 THEN '56-60'
  WHEN {a} BETWEEN 61 AND 65 THEN '61-65' WHEN {a} BETWEEN 66 AND 70 THEN '66-70'
  WHEN {a} BETWEEN 71 AND 200 THEN 'Over 70' END"""

AGE_BANDS = f"SELECT id, age, {_BAND.format(a='age')} AS band FROM ({AGES_AT_INCIDENT})"

EVENT_TIMES_SHOWN = f"""
SELECT id, strftime({_INSTANT.format(c='incident_date')}, '%d-%m-%Y   %H:%M') AS shown FROM force_reports
"""

AGED_INCIDENTS = f"""
SELECT i.id, i.type, i.incident_date, i.agency_id, i.offender_no, i.booking_id,
       CAST(NULL AS VARCHAR) AS living_unit, e.name AS location,
       CAST(year(i.incident_date) - year({_BIRTH.format(c='d.birth_date')}) AS INTEGER) AS age_at_incident
FROM ({INCIDENTS}) i JOIN ({DEMOGRAPHICS}) d ON i.booking_id = d.id
JOIN ({ESTABLISHMENTS}) e ON i.agency_id = e.id
"""

ALL_AGED_INCIDENTS_IN_RANGE = f"""
SELECT * FROM ({AGED_INCIDENTS})
WHERE CAST(incident_date AS DATE) BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
"""

ESTABLISHMENTS_BY_NAME = """
SELECT AGY_LOC_ID AS id, DESCRIPTION AS name FROM agency_locations
ORDER BY name ASC NULLS LAST, id ASC NULLS LAST
"""

WEEKLY_INCIDENTS = f"""
SELECT CAST(date_trunc('week', incident_date) AS DATE) AS week_start, count(id) AS incidents
FROM ({INCIDENTS}) WHERE incident_date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC
"""

INCIDENTS_PER_BAND = f"""
WITH bands(band, band_order) AS (VALUES ('Under 21', 1), ('21-25', 2), ('26-30', 3), ('31-35', 4),
  ('36-40', 5), ('41-45', 6), ('46-50', 7), ('51-55', 8), ('56-60', 9), ('61-65', 10), ('66-70', 11),
  ('Over 70', 12)),
labelled AS (SELECT {_BAND.format(a='age_at_incident')} AS band FROM ({AGED_INCIDENTS})),
counted AS (SELECT band, count(*) AS n FROM labelled GROUP BY band)
SELECT b.band, CAST(b.band_order AS INTEGER) AS band_order, coalesce(c.n, 0) AS incidents
FROM bands b LEFT JOIN counted c ON c.band = b.band
UNION ALL
SELECT NULL, 13, n FROM counted WHERE band IS NULL
"""

UNMATCHED_INCIDENTS = """
SELECT r.id, r.booking_id, r.agency_id, CASE
  WHEN b.OFFENDER_BOOK_ID IS NULL THEN 'no_booking'
  WHEN o.OFFENDER_ID IS NULL THEN 'no_person'
  WHEN a.AGY_LOC_ID IS NULL THEN 'no_establishment' END AS reason
FROM force_reports r
LEFT JOIN offender_bookings b ON r.booking_id = b.OFFENDER_BOOK_ID
LEFT JOIN offenders o ON b.OFFENDER_ID = o.OFFENDER_ID
LEFT JOIN agency_locations a ON r.agency_id = a.AGY_LOC_ID
WHERE b.OFFENDER_BOOK_ID IS NULL OR o.OFFENDER_ID IS NULL OR a.AGY_LOC_ID IS NULL
"""

INCIDENTS_PER_ESTABLISHMENT = f"""
SELECT agency_id AS establishment_id, location, count(*) AS incidents,
       count(DISTINCT offender_no) AS people
FROM ({AGED_INCIDENTS}) GROUP BY agency_id, location
"""

UNIT_OCCUPANCY = """
WITH occ AS (SELECT LIVING_UNIT_ID AS unit, count(*) AS n FROM offender_bookings
             WHERE ACTIVE_FLAG = 'Y' AND LIVING_UNIT_ID IS NOT NULL GROUP BY 1)
SELECT l.INTERNAL_LOCATION_ID AS id, l.AGY_LOC_ID AS establishment_id, l.DESCRIPTION AS name,
       l.CAPACITY AS capacity, coalesce(o.n, 0) AS occupants,
       (l.CAPACITY IS NOT NULL AND coalesce(o.n, 0) > l.CAPACITY) AS over_capacity
FROM internal_locations l LEFT JOIN occ o ON o.unit = l.INTERNAL_LOCATION_ID
"""

# Recorded ages that differ from completed years on 2026-06-30 (the job's default date).
STALE_RECORDED_AGES = f"""
WITH p AS (SELECT OFFENDER_ID, CAST(AGE AS INTEGER) AS recorded_age,
                  {_BIRTH.format(c='BIRTH_DATE')} AS b FROM offenders),
c AS (SELECT OFFENDER_ID, recorded_age, CAST(2026 - year(b) - CASE WHEN 6 < month(b)
        OR (6 = month(b) AND 30 < day(b)) THEN 1 ELSE 0 END AS INTEGER) AS computed_age FROM p)
SELECT * FROM c WHERE computed_age IS NOT NULL AND recorded_age IS NOT NULL
  AND recorded_age <> computed_age
"""

FORCE_USED_PER_ESTABLISHMENT = """
WITH forms AS (
  SELECT agency_id, CASE WHEN json_valid(form_response) THEN form_response::JSON END AS form FROM force_reports
)
SELECT l.AGY_LOC_ID AS id, l.DESCRIPTION AS name, count(*) AS reports,
       count(*) FILTER (WHERE CAST(json_extract(form, '$.incidentDetails.plannedUseOfForce') AS VARCHAR) = 'true') AS planned,
       count(*) FILTER (WHERE CAST(json_extract(form, '$.useOfForceDetails.restraint') AS VARCHAR) = 'true') AS restraint,
       count(*) FILTER (WHERE CAST(json_extract(form, '$.useOfForceDetails.batonDrawn') AS VARCHAR) = 'true') AS baton_drawn,
       count(*) FILTER (WHERE CAST(json_extract(form, '$.evidence.cctvRecording') AS VARCHAR) = '"YES"') AS recorded,
       sum(coalesce(json_array_length(form, '$.incidentDetails.witnesses'), 0)) AS witnesses
FROM agency_locations l JOIN forms f ON f.agency_id = l.AGY_LOC_ID
GROUP BY ALL
"""
