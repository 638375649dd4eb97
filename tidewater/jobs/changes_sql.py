"""Reference SQL (DuckDB dialect) stating what the change-feed jobs return.

Each constant is a complete query over tables registered under their layout
names (``cdc_records``, ``source_registry``, ...).  Tests run it beside the
Spark job and compare the rows.
"""

# Decoded stream records: the document when data is one JSON object, its
# metadata fields, and the event time (UTC, truncated to microseconds).
DECODED_RECORDS = r"""
WITH docs AS (
  SELECT *, CASE WHEN regexp_matches(data, '^\s*\{') AND json_valid(data) THEN data END AS doc
  FROM cdc_records
)
SELECT *,
  json_extract_string(doc, '$.metadata."record-type"') AS record_type,
  json_extract_string(doc, '$.metadata.operation') AS operation,
  json_extract_string(doc, '$.metadata."schema-name"') AS schema_name,
  json_extract_string(doc, '$.metadata."table-name"') AS table_name,
  TRY_CAST(replace(regexp_replace(regexp_replace(json_extract_string(doc, '$.metadata.timestamp'),
      'Z$', ''), '(\.\d{6})\d+', '\1'), 'T', ' ') AS TIMESTAMP) AS event_time
FROM docs
"""

# Registered data events with a change operation and a non-null key.
KEYED_EVENTS = f"""
WITH decoded AS ({DECODED_RECORDS}),
registry AS (SELECT DISTINCT lower(source_name) AS source_name, local_table, key_column FROM source_registry)
SELECT r.local_table, json_extract_string(d.doc, '$.data."' || r.key_column || '"') AS key,
       d.operation, d.event_time, d.sequence_number, d.approximate_arrival_timestamp,
       lpad(d.sequence_number, 64, '0') AS seq_order, d.doc
FROM decoded d JOIN registry r ON lower(d.schema_name || '.' || d.table_name) = r.source_name
WHERE d.record_type = 'data' AND d.operation IN ('load', 'insert', 'update', 'delete')
"""

CHANGED_TABLES = f"""
WITH decoded AS ({DECODED_RECORDS})
SELECT schema_name, table_name, count(*) AS events FROM decoded
WHERE record_type = 'data' GROUP BY schema_name, table_name
"""

RESOLVED_SOURCES = f"""
WITH decoded AS ({DECODED_RECORDS})
SELECT d.sequence_number, d.schema_name, d.table_name, r.local_schema, r.local_table, r.key_column
FROM decoded d LEFT JOIN source_registry r ON lower(d.schema_name || '.' || d.table_name) = lower(r.source_name)
WHERE d.record_type IN ('data', 'control')
"""

LATEST_CHANGE_PER_KEY = f"""
WITH keyed AS ({KEYED_EVENTS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY local_table, key
      ORDER BY event_time DESC NULLS LAST, seq_order DESC) AS rn
  FROM keyed WHERE key IS NOT NULL
)
SELECT local_table, key, operation, event_time, sequence_number FROM ranked WHERE rn = 1
"""

NEWEST_PER_KEY_AND_OPERATION = f"""
WITH keyed AS ({KEYED_EVENTS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY local_table, key, operation
      ORDER BY event_time DESC NULLS LAST, seq_order DESC) AS rn
  FROM keyed WHERE key IS NOT NULL
)
SELECT local_table, key, operation, event_time, sequence_number FROM ranked WHERE rn = 1
"""

# An event is late when a newer event of its key arrived earlier.
LATE_CHANGES = f"""
WITH keyed AS (SELECT DISTINCT * FROM ({KEYED_EVENTS}) WHERE key IS NOT NULL),
pairs AS (
  SELECT a.local_table, a.key, a.sequence_number, a.event_time, a.approximate_arrival_timestamp AS arrival,
         min(b.approximate_arrival_timestamp) AS newer_arrival
  FROM keyed a JOIN keyed b ON a.local_table = b.local_table AND a.key = b.key
   AND (b.event_time > a.event_time OR (b.event_time = a.event_time AND b.seq_order > a.seq_order))
  GROUP BY ALL
)
SELECT local_table, key, sequence_number, event_time,
       (epoch_us(arrival) - epoch_us(newer_arrival)) / 1000000.0 AS lag_seconds
FROM pairs WHERE newer_arrival < arrival
"""

UNREGISTERED_SOURCES = f"""
WITH decoded AS ({DECODED_RECORDS})
SELECT lower(d.schema_name || '.' || d.table_name) AS source_name, count(*) AS events,
       min(d.event_time) AS first_seen, max(d.event_time) AS last_seen
FROM decoded d LEFT JOIN source_registry r ON lower(d.schema_name || '.' || d.table_name) = lower(r.source_name)
WHERE d.schema_name IS NOT NULL AND d.table_name IS NOT NULL AND r.source_name IS NULL
GROUP BY 1
"""

CHANGE_VOLUME_BY_TABLE = f"""
WITH decoded AS ({DECODED_RECORDS})
SELECT r.local_table, d.operation,
       date_trunc('hour', d.approximate_arrival_timestamp AT TIME ZONE 'UTC') AS hour, count(*) AS events
FROM decoded d LEFT JOIN source_registry r ON lower(d.schema_name || '.' || d.table_name) = lower(r.source_name)
WHERE d.record_type IN ('data', 'control')
GROUP BY ALL
"""

UNDECODABLE_RECORDS = r"""
SELECT sequence_number, partition_key, data, reason FROM (
  SELECT *, CASE
    WHEN data IS NULL THEN 'null'
    WHEN trim(data) = '' THEN 'empty'
    WHEN NOT json_valid(data) THEN 'not_json'
    WHEN NOT regexp_matches(data, '^\s*\{') THEN 'not_object'
    WHEN json_type(data, '$.metadata') IS DISTINCT FROM 'OBJECT' THEN 'no_metadata'
  END AS reason FROM cdc_records
) WHERE reason IS NOT NULL
"""

DELETED_BOOKING_KEYS_REMOVED = f"""
WITH keyed AS ({KEYED_EVENTS})
SELECT b.* FROM offender_bookings b
WHERE CAST(b.OFFENDER_BOOK_ID AS VARCHAR) NOT IN (
  SELECT key FROM keyed WHERE local_table = 'offender_bookings' AND operation = 'delete' AND key IS NOT NULL)
"""

# Declared long columns of each local table, from the registry's schema JSON.
_LONG_COLUMNS = """
SELECT DISTINCT local_table, f->>'$.name' AS name
FROM (SELECT local_table, unnest(CAST(json_extract(schema_json, '$.fields') AS JSON[])) AS f
      FROM source_registry)
WHERE f->>'$.type' = 'long'
"""

# Registered data events (replays once) with a null key or a non-integer long column.
INVALID_CHANGES = f"""
WITH decoded AS ({DECODED_RECORDS}),
registry AS (SELECT DISTINCT lower(source_name) AS source_name, local_table, key_column FROM source_registry),
events AS (
  SELECT DISTINCT d.sequence_number, r.local_table, r.key_column, d.doc
  FROM decoded d JOIN registry r ON lower(d.schema_name || '.' || d.table_name) = r.source_name
  WHERE d.record_type = 'data' AND d.operation IN ('load', 'insert', 'update', 'delete')
)
SELECT sequence_number, local_table, 'null_key' AS problem FROM events
WHERE json_extract_string(doc, '$.data."' || key_column || '"') IS NULL
UNION ALL
SELECT e.sequence_number, e.local_table, 'mistyped:' || c.name
FROM events e JOIN ({_LONG_COLUMNS}) c ON c.local_table = e.local_table
WHERE json_type(e.doc, '$.data."' || c.name || '"') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
   OR (json_type(e.doc, '$.data."' || c.name || '"') = 'UBIGINT'
       AND TRY_CAST(json_extract_string(e.doc, '$.data."' || c.name || '"') AS BIGINT) IS NULL)
"""

# Payload fields the declared schema lacks (with the events carrying them), and declared
# columns no event sent.
UNDECLARED_PAYLOAD_FIELDS = f"""
WITH decoded AS ({DECODED_RECORDS}),
registry AS (SELECT DISTINCT lower(source_name) AS source_name, local_table FROM source_registry),
events AS (
  SELECT DISTINCT d.sequence_number, r.local_table, d.doc
  FROM decoded d JOIN registry r ON lower(d.schema_name || '.' || d.table_name) = r.source_name
  WHERE d.record_type = 'data' AND d.operation IN ('load', 'insert', 'update', 'delete')
),
sent AS (
  SELECT local_table, field, count(*) AS events
  FROM (SELECT local_table, unnest(json_keys(doc, '$.data')) AS field FROM events
        WHERE json_type(doc, '$.data') = 'OBJECT')
  GROUP BY ALL
),
declared AS (
  SELECT DISTINCT local_table, f->>'$.name' AS field
  FROM (SELECT local_table, unnest(CAST(json_extract(schema_json, '$.fields') AS JSON[])) AS f
        FROM source_registry)
)
SELECT s.local_table, s.field, 'undeclared' AS kind, s.events FROM sent s
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.local_table = s.local_table AND d.field = s.field)
UNION ALL
SELECT d.local_table, d.field, 'never_sent', 0 FROM declared d
WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.local_table = d.local_table AND s.field = d.field)
"""

LATE_SHARE_PER_DAY = f"""
WITH late AS ({LATE_CHANGES}),
events AS (
  SELECT local_table, sequence_number, min(approximate_arrival_timestamp) AS arrival
  FROM ({KEYED_EVENTS}) WHERE key IS NOT NULL GROUP BY ALL
)
SELECT e.local_table, CAST(e.arrival AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(l.sequence_number) AS late_events, count(l.sequence_number) / count(*) AS late_share
FROM events e LEFT JOIN late l USING (local_table, sequence_number)
GROUP BY ALL
"""

# Every event that applies, from both batches, with the first batch that holds it.
EVENTS_SENT_ON = f"""
WITH both_batches AS (SELECT * FROM cdc_records UNION ALL BY NAME SELECT * FROM cdc_next_records)
SELECT DISTINCT sequence_number,
  json_extract_string(doc, '$.metadata."schema-name"') || '.' || json_extract_string(doc, '$.metadata."table-name"')
    AS partition_key,
  CAST(CASE WHEN sequence_number IN (SELECT sequence_number FROM cdc_records) THEN 1 ELSE 2 END AS INTEGER) AS batch
FROM ({KEYED_EVENTS.replace('FROM cdc_records', 'FROM both_batches')}) WHERE key IS NOT NULL
"""
