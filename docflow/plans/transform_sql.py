"""DuckDB statements of the transform jobs and their checks.

Each statement reads views named after the tables and returns the same rows as the
job of the same name.
"""

from docflow.plans.landing_sql import DL_CTE, safe

PROCESSED_PATHS = f"""WITH {DL_CTE}
SELECT source_identity || ':' || file_hash AS transformation_identity,
  'processed/' || {safe('body')} || '/' || partition_date || '/' || left(file_hash, 12) || '/' || {safe('identifier')}
    || '.' || file_extension AS transformed_file_path,
  CASE WHEN file_extension = 'html' THEN 'text/html' ELSE coalesce(source_content_type, 'application/octet-stream') END
    AS output_content_type
FROM dl"""

_COPY = f"""{DL_CTE},
rows AS (
  SELECT * FROM dl WHERE file_extension IN ('pdf', 'doc', 'docx')
    AND published_date BETWEEN '2010-01-01' AND '2022-12-31'
),
out AS (
  SELECT r.*, r.source_identity || ':' || r.file_hash AS ti, sha256(o.content) AS oh, o.path IS NOT NULL AS present,
    (SELECT first(transformed_file_hash) FROM processed_records pr
     WHERE pr.transformation_identity = r.source_identity || ':' || r.file_hash) AS sh,
    EXISTS (SELECT 1 FROM processed_records pr WHERE pr.transformation_identity = r.source_identity || ':' || r.file_hash) AS stored
  FROM rows r LEFT JOIN objects o ON o.bucket = r.landing_bucket AND o.path = r.file_path
),
cls AS (
  SELECT *, CASE WHEN NOT present THEN 'failed' WHEN NOT stored THEN 'new' WHEN sh = oh THEN 'unchanged'
                 ELSE 'conflict' END AS status
  FROM out
)"""

TRANSFORM_COPY_DOCUMENTS = f"""WITH {_COPY}
SELECT ti AS transformation_identity, status,
  'processed/' || {safe('body')} || '/' || partition_date || '/' || left(file_hash, 12) || '/' || {safe('identifier')}
    || '.' || file_extension AS transformed_file_path,
  CASE WHEN status <> 'failed' THEN oh END AS transformed_file_hash
FROM cls"""

TRANSFORMATION_SUMMARY = f"""WITH {_COPY}
SELECT count(*) AS found, count(*) FILTER (status = 'new') AS succeeded, count(*) FILTER (status = 'unchanged') AS skipped,
  count(*) FILTER (status IN ('failed', 'conflict')) AS failed
FROM cls"""

FAILURE_GATE = f"""WITH {_COPY}
SELECT count(*) FILTER (status IN ('failed', 'conflict')) AS failed_records,
  count(*) FILTER (status IN ('failed', 'conflict')) > 0 AS run_failed
FROM cls"""

TRANSFORM_IDEMPOTENCY_CHECK = """
SELECT p.transformation_identity,
  CASE WHEN o.path IS NULL THEN 'missing' WHEN sha256(o.content) = p.transformed_file_hash THEN 'unchanged'
       ELSE 'conflict' END AS outcome
FROM processed_records p LEFT JOIN objects o ON o.bucket = p.landing_bucket AND o.path = p.landing_file_path
WHERE p.file_extension IN ('pdf', 'doc', 'docx')"""
