"""Reference SQL (DuckDB dialect) for the landed-file and notice jobs."""

# Paths named by object-created notices: s3://bucket/URL-decoded key.
NAMED_PATHS = r"""
SELECT 's3://' || (r->>'$.s3.bucket.name') || '/' || url_decode(replace(r->>'$.s3.object.key', '+', ' ')) AS path,
       received_at
FROM (SELECT received_at, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS r
      FROM bucket_notices WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY')
WHERE (r->>'$.s3.bucket.name') IS NOT NULL AND (r->>'$.s3.object.key') IS NOT NULL
"""

MISSING_AND_UNANNOUNCED_FILES = f"""
WITH named AS (SELECT path, min(received_at) AS first_notice FROM ({NAMED_PATHS}) GROUP BY path)
SELECT n.path, 'missing' AS kind, n.first_notice FROM named n
WHERE n.path NOT IN (SELECT path FROM cdc_files)
UNION ALL
SELECT f.path, 'unannounced', CAST(NULL AS TIMESTAMPTZ) FROM cdc_files f
WHERE f.path NOT IN (SELECT path FROM named)
"""
