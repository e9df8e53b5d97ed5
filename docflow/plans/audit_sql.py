"""DuckDB statements of the zone and store audits.

Each statement reads views named after the tables and returns the same rows as the
job of the same name.
"""

from docflow.plans.landing_sql import DL_CTE, LP_CTE, PREPARED, safe, trim

SAFE_FILENAMES = f"""
SELECT value, {safe('value')} AS safe FROM (
  SELECT identifier AS value FROM landing_records UNION SELECT body FROM landing_records)"""

LANDING_RANGE = f"""WITH {DL_CTE}
SELECT row_number() OVER (ORDER BY published_date COLLATE "binary", source_identity, file_hash) AS rank,
  source_identity, file_hash, identifier, title, description, published_date, body, source_url, document_url,
  partition_date, partition_start, partition_end, source_content_type, file_extension, landing_bucket, file_path,
  ingested_at
FROM dl WHERE published_date BETWEEN '2015-06-01' AND '2016-06-30'"""

ATTACH_LANDING_BYTES = f"""WITH {DL_CTE}
SELECT d.source_identity, d.file_hash, d.file_path, o.path IS NOT NULL AS present, octet_length(o.content) AS size,
  CASE WHEN o.path IS NOT NULL THEN sha256(o.content) = d.file_hash END AS hash_ok
FROM dl d LEFT JOIN objects o ON o.bucket = d.landing_bucket AND o.path = d.file_path"""

LANDING_VS_PROCESSED_COUNTS = f"""WITH {DL_CTE},
l AS (SELECT partition_date, count(*) AS landed FROM dl GROUP BY 1),
p AS (SELECT partition_date, count(*) AS processed FROM processed_records GROUP BY 1)
SELECT coalesce(l.partition_date, p.partition_date) AS partition_date, coalesce(landed, 0) AS landed,
  coalesce(processed, 0) AS processed, coalesce(landed, 0) - coalesce(processed, 0) AS gap
FROM l FULL OUTER JOIN p ON l.partition_date = p.partition_date"""

OBJECT_COUNTS_BY_ZONE_MONTH = r"""
SELECT bucket, nullif(regexp_extract(path, '/([0-9]{4}-[0-9]{2})/', 1), '') AS month, count(*) AS objects,
  sum(octet_length(content))::BIGINT AS bytes
FROM objects GROUP BY 1, 2"""

UNIQUENESS_AUDIT = """
SELECT 'landing' AS table_name, source_identity || ':' || file_hash AS key_value, count(*) AS copies,
  count(DISTINCT landing_records) = 1 AS identical
FROM landing_records GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'processed', transformation_identity, count(*), count(DISTINCT processed_records) = 1
FROM processed_records GROUP BY 2 HAVING count(*) > 1"""

LINEAGE_CHECK = """
SELECT p.transformation_identity,
  EXISTS (SELECT 1 FROM landing_records l WHERE l.file_path = p.landing_file_path AND l.landing_bucket = p.landing_bucket
          AND l.file_hash = p.landing_file_hash AND l.source_identity = p.source_identity) AS landing_found,
  p.transformation_identity = p.source_identity || ':' || p.landing_file_hash AS identity_ok,
  EXISTS (SELECT 1 FROM objects o WHERE o.bucket = p.landing_bucket AND o.path = p.landing_file_path) AS object_found,
  o2.path IS NOT NULL AS output_found,
  CASE WHEN o2.path IS NOT NULL THEN sha256(o2.content) = p.transformed_file_hash END AS output_hash_ok
FROM processed_records p LEFT JOIN objects o2 ON o2.bucket = p.processed_bucket AND o2.path = p.transformed_file_path"""

ORPHAN_OBJECTS = """
SELECT path, bucket, octet_length(content) AS size, stored_at FROM objects o
WHERE NOT EXISTS (SELECT 1 FROM landing_records l WHERE l.landing_bucket = o.bucket AND l.file_path = o.path)
  AND NOT EXISTS (SELECT 1 FROM processed_records p WHERE p.processed_bucket = o.bucket AND p.transformed_file_path = o.path)"""

PATH_COLLISIONS = f"""
WITH b AS (
  SELECT *, 'landing/' || {safe('body')} || '/' || partition_date || '/' || {safe('identifier')} || '.' || file_extension AS base_path
  FROM landing_records
)
SELECT base_path, count(DISTINCT source_identity) AS identities,
  max(CASE WHEN file_path = base_path THEN source_identity END) AS holder
FROM b GROUP BY base_path HAVING count(DISTINCT source_identity) >= 2"""

UNPARSABLE_DATES_AUDIT = f"""WITH {DL_CTE}
SELECT body, published_date, count(*) AS versions FROM dl
WHERE published_date IS NULL OR NOT regexp_full_match(published_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
GROUP BY body, published_date"""

VERSIONS_PER_IDENTITY_DISTRIBUTION = """
SELECT body, versions, count(*) AS identities FROM (
  SELECT body, source_identity, count(DISTINCT file_hash) AS versions FROM landing_records GROUP BY 1, 2
) GROUP BY 1, 2"""

CHANGE_RATE_BY_MONTH = """
SELECT partition_date, body, count(*) AS identities, count(*) FILTER (n >= 2) AS changed, sum(n)::BIGINT AS versions
FROM (SELECT partition_date, body, source_identity, count(DISTINCT file_hash) AS n FROM landing_records GROUP BY 1, 2, 3)
GROUP BY 1, 2"""

SHARED_CONTENT_IDENTITIES = "WITH " + LP_CTE + ", " + PREPARED.strip() + f""",
after AS (
  SELECT DISTINCT source_identity, file_hash, body, {trim('identifier')} AS identifier FROM landing_records
  UNION
  SELECT lp.source_identity, lp.file_hash, p.body, {trim('p.identifier')} FROM lp JOIN prepared p USING (fetch_seq)
)
SELECT file_hash, count(*) AS identities, count(DISTINCT body) AS bodies,
  count(DISTINCT identifier) AS identifiers, min(identifier) AS first_identifier
FROM after GROUP BY file_hash HAVING count(*) >= 2"""

TRANSFORM_BACKLOG = f"""WITH {DL_CTE}
SELECT source_identity || ':' || file_hash AS transformation_identity, source_identity, file_hash, body,
  partition_date, published_date, file_extension
FROM dl
WHERE NOT EXISTS (
  SELECT 1 FROM processed_records p WHERE p.transformation_identity = dl.source_identity || ':' || dl.file_hash
)"""
