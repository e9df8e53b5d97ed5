"""DuckDB statements of the jobs on decisions over time and on exported files.

Each statement reads views named after the tables and returns the same rows as
the job of the same name.
"""

from docflow.plans.landing_sql import DISPLAYED_ISO, DL_CTE, LP_CTE, PREPARED, PUBLISHED_DATE_CASE, WS, trim

SERVED_VERSION_PERIODS = "WITH " + PREPARED.strip() + f""", {DL_CTE},
seen AS (
  SELECT DISTINCT source_identity, file_hash, ingested_at AS seen_at, NULL::BIGINT AS seq FROM dl
  UNION ALL SELECT source_identity, file_hash, fetched_at, fetch_seq FROM prepared WHERE reason IS NULL
),
marked AS (
  SELECT *, file_hash IS DISTINCT FROM lag(file_hash) OVER w AS starts FROM seen
  WINDOW w AS (PARTITION BY source_identity ORDER BY seen_at, seq NULLS FIRST, file_hash)
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (
    PARTITION BY source_identity ORDER BY seen_at, seq NULLS FIRST, file_hash ROWS UNBOUNDED PRECEDING) AS period_no
  FROM marked
),
periods AS (
  SELECT source_identity, period_no, any_value(file_hash) AS file_hash, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
    count(*) AS sightings
  FROM numbered GROUP BY source_identity, period_no
)
SELECT *, lead(first_seen) OVER (PARTITION BY source_identity ORDER BY period_no) AS replaced_at FROM periods"""

MISSED_CORRECTIONS = "WITH " + PREPARED.strip() + rf""",
dates AS (SELECT fetch_seq, {PUBLISHED_DATE_CASE} AS published_date FROM (SELECT *, {DISPLAYED_ISO} AS iso FROM fetches)),
newest AS (
  SELECT p.*, d.published_date,
    nullif({trim("regexp_replace(p.title, '" + WS + "+', ' ', 'g')")}, '') AS clean_title,
    nullif({trim('p.description')}, '') AS clean_description
  FROM prepared p JOIN dates d USING (fetch_seq) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY source_identity, file_hash ORDER BY fetched_at DESC, fetch_seq DESC) = 1
),
both_rows AS (
  SELECT l.*, n.fetch_seq, n.clean_title, n.clean_description, n.published_date AS new_date, n.source_url AS new_url,
    n.document_url AS new_document
  FROM (SELECT DISTINCT ON (source_identity, file_hash) * FROM landing_records) l JOIN newest n USING (source_identity, file_hash)
),
fields AS (
  SELECT source_identity, file_hash, 'title' AS field, title AS stored, clean_title AS current, fetch_seq FROM both_rows
  UNION ALL SELECT source_identity, file_hash, 'description', description, clean_description, fetch_seq FROM both_rows
  UNION ALL SELECT source_identity, file_hash, 'published_date', published_date, new_date, fetch_seq FROM both_rows
  UNION ALL SELECT source_identity, file_hash, 'source_url', source_url, new_url, fetch_seq FROM both_rows
  UNION ALL SELECT source_identity, file_hash, 'document_url', document_url, new_document, fetch_seq FROM both_rows
)
SELECT * FROM fields WHERE stored IS DISTINCT FROM current"""

REUNITE_SPLIT_DECISIONS = "WITH RECURSIVE " + LP_CTE + f""",
versions AS (
  SELECT DISTINCT ON (source_identity, file_hash) source_identity, file_hash, body, {trim('identifier')} AS identifier,
    source_url, ingested_at, NULL::BIGINT AS seq
  FROM landing_records
  UNION ALL
  SELECT lp.source_identity, lp.file_hash, f.body, {trim('f.identifier')}, f.source_url, NULL, lp.fetch_seq
  FROM lp JOIN fetches f USING (fetch_seq)
),
marks AS (
  SELECT DISTINCT source_identity, [body, identifier] AS mark FROM versions WHERE {trim('body')} <> '' AND identifier <> ''
  UNION SELECT source_identity, [source_url] FROM versions WHERE {trim('source_url')} <> ''
),
links AS (
  SELECT DISTINCT m.source_identity AS a, n.source_identity AS b FROM marks m JOIN marks n USING (mark)
),
reached AS (
  SELECT DISTINCT source_identity AS a, source_identity AS b FROM versions
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
decisions AS (SELECT a AS source_identity, min(b) AS decision_id FROM reached GROUP BY a),
firsts AS (
  SELECT decision_id, file_hash, seq IS NOT NULL AS is_new, ingested_at, seq FROM versions JOIN decisions USING (source_identity)
  QUALIFY row_number() OVER (PARTITION BY decision_id, file_hash ORDER BY seq NULLS FIRST, ingested_at) = 1
),
numbered AS (
  SELECT decision_id, file_hash,
    row_number() OVER (PARTITION BY decision_id ORDER BY is_new, ingested_at, seq, file_hash) AS version_no
  FROM firsts
)
SELECT source_identity, file_hash, decision_id, version_no
FROM versions JOIN decisions USING (source_identity) JOIN numbered USING (decision_id, file_hash)"""

EXPORT_ZONE_FILES = """
WITH recorded AS (
  SELECT landing_bucket AS bucket, file_path AS path, file_hash AS hash FROM landing_records
  UNION SELECT processed_bucket, transformed_file_path, transformed_file_hash FROM processed_records
),
hashes AS (SELECT bucket, path, list(hash) AS hashes FROM recorded GROUP BY bucket, path),
files AS (SELECT bucket, path, octet_length(content) AS size, sha256(content) AS file_hash FROM objects)
SELECT bucket, path, size, file_hash,
  CASE WHEN file_hash IS NULL THEN 'missing' WHEN hashes IS NULL THEN 'unrecorded'
       WHEN hashes = [file_hash] THEN 'ok' ELSE 'changed' END AS status
FROM files FULL JOIN hashes USING (bucket, path)"""
