"""DuckDB statements of the edition and repair jobs.

Each statement reads views named after the tables and returns the same rows as the
job of the same name.
"""

EXPORT_CURRENT_DECISIONS = """
WITH versions AS (SELECT DISTINCT ON (source_identity, file_hash) * FROM landing_records),
known AS (
  SELECT v.*, o.content,
    row_number() OVER (PARTITION BY v.source_identity ORDER BY v.ingested_at DESC, v.file_hash DESC) AS age,
    o.path IS NOT NULL AS available
  FROM versions v
  LEFT JOIN processed_records p ON p.transformation_identity = v.source_identity || ':' || v.file_hash
  LEFT JOIN objects o ON o.bucket = p.processed_bucket AND o.path = p.transformed_file_path
)
SELECT source_identity, file_hash, identifier, title, description, published_date, body, source_url, document_url,
  file_extension, content, age > 1 AS outdated
FROM known WHERE available
QUALIFY row_number() OVER (PARTITION BY source_identity ORDER BY age) = 1"""

RESTORE_MISSING_OBJECTS = """
WITH lost AS (
  SELECT DISTINCT source_identity, file_hash, landing_bucket, file_path FROM landing_records l
  WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.bucket = l.landing_bucket AND o.path = l.file_path)
),
bytes AS (
  SELECT sha256(content) AS file_hash, any_value(content) AS content
  FROM (SELECT raw_bytes AS content FROM fetches UNION ALL SELECT content FROM objects) GROUP BY 1
)
SELECT source_identity, file_hash, landing_bucket, file_path, b.content IS NOT NULL AS restored, b.content
FROM lost LEFT JOIN bytes b USING (file_hash)"""
