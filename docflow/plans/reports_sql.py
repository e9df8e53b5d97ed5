"""DuckDB statements of the landing-run reports and of the landing and de-duplication streams.

Each statement reads views named after the tables and returns the same rows as the
job of the same name.
"""

from docflow.plans.landing_sql import LF_CTE, PREPARED

FETCH_REPEAT_RATES = "WITH " + LF_CTE + """
SELECT f.body, count(*) AS fetches, count(*) FILTER (status = 'landed') AS landed,
  count(*) FILTER (status = 'unchanged') AS unchanged, count(*) FILTER (status = 'failed') AS failed,
  count(*) FILTER (status = 'unchanged') / count(*) AS unchanged_share
FROM lf JOIN fetches f USING (fetch_seq) GROUP BY f.body"""

STREAM_LAND_FETCHES = "WITH " + LF_CTE + """
SELECT source_identity, file_hash, file_path, fetch_seq FROM lf WHERE status = 'landed'"""

STREAM_DEDUPE_FETCHES = "WITH " + PREPARED.strip() + """
SELECT source_identity, file_hash, min(fetch_seq) AS fetch_seq
FROM prepared WHERE source_identity IS NOT NULL GROUP BY source_identity, file_hash"""
