"""Set-based statements of the landing rules, in DuckDB SQL.

They restate what the Spark landing plan computes, over views named after the
tables (``fetches``, ``landing_records``, ``objects``), and serve as an
independent check of it. ``SAFE`` expands to the path-component rule.
"""

#: Unicode whitespace as a RE2 class (RE2's own \s is ASCII only).
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

#: Characters replaced in path components.
UNSAFE = r'[\\/:*?"<>|\x00-\x1f]'

#: Path-safe component of the SQL expression ``{x}`` (see ``safe_component``).
SAFE = (
    "coalesce(nullif(regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace({x}, '^" + WS + "+|" + WS + "+$', '', 'g'),"
    " '" + UNSAFE + "', '_', 'g'), '" + WS + "+', ' ', 'g'), '^[ .]+|[ .]+$', '', 'g'), ''), 'unknown')"
)

#: Trimmed text (Unicode whitespace, as in the Spark rule).
TRIM = "regexp_replace({x}, '^" + WS + "+|" + WS + "+$', '', 'g')"

#: HTML sniff on a blob: its text form shows bytes outside ASCII as \xHH.
SNIFF = r"regexp_matches(lower({x}::VARCHAR), '^( |\\x09|\\x0a|\\x0b|\\x0c|\\x0d|\t|\n|\r)*<(!doctype html|html)')"


def safe(x: str) -> str:
    return SAFE.replace("{x}", x)


def trim(x: str) -> str:
    return TRIM.replace("{x}", x)


#: Per fetch: failure reason, identity, hash, extension and stored type.
PREPARED = rf"""
prepared AS (
  SELECT f.*,
    CASE WHEN f.identifier IS NULL OR {trim('f.identifier')} = '' OR f.source_url IS NULL
           THEN 'result_missing_identifier_or_url'
         WHEN ext NOT IN ('pdf','doc','docx','html') THEN 'unsupported_type' END AS reason
  FROM (
    SELECT *,
      CASE WHEN identifier IS NULL OR {trim('identifier')} = '' THEN NULL
           ELSE sha256(body || ':' || identifier) END AS source_identity,
      CASE WHEN identifier IS NULL OR {trim('identifier')} = '' THEN NULL
           ELSE sha256(raw_bytes) END AS file_hash,
      CASE WHEN document_url IS NULL OR document_url = '' THEN 'html'
           WHEN left(hex(raw_bytes), 8) = '25504446' OR ct LIKE '%pdf%' THEN 'pdf'
           WHEN ct LIKE '%wordprocessingml.document%' OR upath LIKE '%.docx' THEN 'docx'
           WHEN ct = 'application/msword' OR upath LIKE '%.doc' THEN 'doc'
           WHEN ct LIKE '%html%' OR upath LIKE '%.html' OR upath LIKE '%.htm' THEN 'html'
           WHEN {SNIFF.replace('{x}', 'raw_bytes')} THEN 'html'
           ELSE 'bin' END AS ext
    FROM (
      SELECT *, coalesce(lower(split_part(content_type, ';', 1)), '') AS ct,
        lower(regexp_extract(document_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1)) AS upath
      FROM fetches
    ) x
  ) f
)"""

#: The landing decision and paths, one row per fetch.
LAND_FETCHES = rf"""
WITH {PREPARED.strip()},
good AS (SELECT * FROM prepared WHERE reason IS NULL),
prior AS (SELECT DISTINCT source_identity, file_hash, file_path FROM landing_records),
firsts AS (
  SELECT source_identity, file_hash, min(fetch_seq) AS fetch_seq FROM good GROUP BY ALL
),
new AS (
  SELECT g.*, substr(g.partition_start, 1, 7) AS pdate,
    'landing/' || {safe('g.body')} || '/' || substr(g.partition_start, 1, 7) || '/' || {safe(trim('g.identifier'))} || '.' || g.ext AS base,
    'landing/' || {safe('g.body')} || '/' || substr(g.partition_start, 1, 7) || '/' || {safe(trim('g.identifier'))}
      || '--' || substr(g.file_hash, 1, 12) || '.' || g.ext AS versioned
  FROM good g JOIN firsts USING (fetch_seq)
  WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.source_identity = g.source_identity AND p.file_hash = g.file_hash)
),
eligible AS (
  SELECT n.* FROM new n
  WHERE NOT EXISTS (SELECT 1 FROM landing_records l WHERE l.source_identity = n.source_identity)
    AND NOT EXISTS (SELECT 1 FROM new m WHERE m.source_identity = n.source_identity AND m.fetch_seq < n.fetch_seq)
    AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.path = n.base)
    AND NOT EXISTS (SELECT 1 FROM new m WHERE m.versioned = n.base AND m.fetch_seq < n.fetch_seq)
),
claims AS (SELECT min(fetch_seq) AS fetch_seq FROM eligible GROUP BY base),
paths AS (
  SELECT n.fetch_seq, n.source_identity, n.file_hash,
    CASE WHEN c.fetch_seq IS NOT NULL THEN n.base ELSE n.versioned END AS file_path,
    c.fetch_seq IS NOT NULL AS is_base
  FROM new n LEFT JOIN claims c USING (fetch_seq)
),
version_paths AS (
  SELECT source_identity, file_hash, file_path FROM prior
  UNION ALL SELECT source_identity, file_hash, file_path FROM paths
)
SELECT p.fetch_seq,
  CASE WHEN p.reason IS NOT NULL THEN 'failed'
       WHEN n.fetch_seq IS NOT NULL THEN 'landed' ELSE 'unchanged' END AS status,
  p.reason,
  CASE WHEN p.reason IS NULL THEN p.source_identity END AS source_identity,
  CASE WHEN p.reason IS NULL THEN p.file_hash END AS file_hash,
  CASE WHEN p.reason IS NULL THEN v.file_path END AS file_path
FROM prepared p
LEFT JOIN paths n ON n.fetch_seq = p.fetch_seq
LEFT JOIN version_paths v ON p.reason IS NULL AND v.source_identity = p.source_identity AND v.file_hash = p.file_hash
"""

#: Paths of newly landed versions (same rules; the final SELECT differs).
LANDING_PATHS = LAND_FETCHES.split("SELECT p.fetch_seq,")[0].replace(
    ",\nversion_paths AS", ",\nunused AS"
) + "SELECT fetch_seq, source_identity, file_hash, file_path, is_base FROM paths\n"


#: Landing decisions as a named relation ``lf`` (one row per fetch).
LF_CTE = "lf AS (" + LAND_FETCHES.strip() + ")"

LP_CTE = "lp AS (" + LANDING_PATHS.strip() + ")"

DL_CTE = "dl AS (SELECT DISTINCT * FROM landing_records)"

#: Normalised published date of ``published_text``, over a relation with ``iso`` from DISPLAYED_ISO.
PUBLISHED_DATE_CASE = rf"""CASE WHEN published_text IS NULL OR published_text = '' THEN NULL
  ELSE coalesce(iso, {trim('published_text')}) END"""

#: ISO form of a displayed d/m/yyyy date in ``published_text``, else null.
DISPLAYED_ISO = rf"""(SELECT CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND t NOT LIKE '%/0000'
   THEN strftime(try_strptime(split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 2), 2, '0') || '-'
        || lpad(split_part(t, '/', 1), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') END
   FROM (SELECT {trim('published_text')} AS t))"""

#: Content type stored with a fetch's bytes (declared, sniffed html or the default).
STORED_TYPE_CASE = """CASE
  WHEN (document_url IS NOT NULL AND document_url <> '') AND ext = 'html'
       AND NOT (ct LIKE '%html%' OR upath LIKE '%.html' OR upath LIKE '%.htm') THEN 'text/html'
  WHEN ct <> '' THEN ct
  WHEN ext = 'pdf' THEN 'application/pdf'
  WHEN ext = 'docx' THEN 'application/vnd.openxmlformats-officedocument.wordprocessingml.document'
  WHEN ext = 'doc' THEN 'application/msword'
  WHEN ext = 'html' THEN 'text/html'
  ELSE 'application/octet-stream' END"""

LATEST_VERSION_PER_IDENTITY = f"""WITH {DL_CTE}
SELECT source_identity, arg_max(file_hash, (ingested_at, file_hash)) AS file_hash,
  arg_max(file_path, (ingested_at, file_hash)) AS file_path, max(ingested_at) AS ingested_at,
  count(DISTINCT file_hash) AS versions
FROM dl GROUP BY source_identity"""

FIRST_OCCURRENCE_IN_BATCH = "WITH " + PREPARED.strip() + """
SELECT source_identity, file_hash, min(fetch_seq) AS first_fetch_seq, count(*) AS fetches, max(fetch_seq) AS last_fetch_seq
FROM prepared WHERE source_identity IS NOT NULL GROUP BY source_identity, file_hash"""

VERSION_NUMBERS = "WITH " + PREPARED.strip() + f""", {DL_CTE},
prior AS (SELECT DISTINCT source_identity, file_hash, ingested_at FROM dl),
new AS (
  SELECT source_identity, file_hash, min(fetch_seq) AS seq FROM prepared WHERE reason IS NULL
  GROUP BY source_identity, file_hash
),
allv AS (
  SELECT source_identity, file_hash, 0 AS o, ingested_at, NULL::BIGINT AS seq, 'prior' AS origin FROM prior
  UNION ALL
  SELECT n.source_identity, n.file_hash, 1, NULL, n.seq, 'new' FROM new n
  WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.source_identity = n.source_identity AND p.file_hash = n.file_hash)
)
SELECT source_identity, file_hash,
  row_number() OVER (PARTITION BY source_identity ORDER BY o, ingested_at, seq, file_hash)::INTEGER AS version_no, origin
FROM allv"""

UNCHANGED_CHECK = "WITH " + PREPARED.strip() + f""", {DL_CTE},
latest AS (SELECT source_identity, arg_max(file_hash, (ingested_at, file_hash)) AS lh FROM dl GROUP BY source_identity)
SELECT p.fetch_seq, p.source_identity, p.file_hash,
  CASE WHEN p.file_hash = l.lh THEN 'latest'
       WHEN EXISTS (SELECT 1 FROM dl d WHERE d.source_identity = p.source_identity AND d.file_hash = p.file_hash) THEN 'older'
       ELSE 'none' END AS match
FROM prepared p LEFT JOIN latest l USING (source_identity)
WHERE p.reason IS NULL"""

LANDING_ROWS = "WITH " + LP_CTE + ", " + PREPARED.strip() + rf""",
dates AS (SELECT fetch_seq, {PUBLISHED_DATE_CASE} AS published_date FROM (SELECT *, {DISPLAYED_ISO} AS iso FROM fetches))
SELECT lp.source_identity, lp.file_hash, {trim('p.identifier')} AS identifier,
  nullif({trim("regexp_replace(p.title, '" + WS + "+', ' ', 'g')")}, '') AS title,
  nullif({trim('p.description')}, '') AS description, d.published_date, p.body, p.source_url, p.document_url,
  substr(p.partition_start, 1, 7) AS partition_date, p.partition_start, p.partition_end,
  {STORED_TYPE_CASE} AS source_content_type,
  p.ext AS file_extension, 'landing' AS landing_bucket, lp.file_path
FROM lp JOIN prepared p USING (fetch_seq) JOIN dates d USING (fetch_seq)"""

NEW_LANDING_OBJECTS = "WITH " + LP_CTE + ", " + PREPARED.strip() + f"""
SELECT lp.file_path AS path, 'landing' AS bucket, p.raw_bytes AS content,
  {STORED_TYPE_CASE} AS content_type,
  lp.fetch_seq
FROM lp JOIN prepared p USING (fetch_seq)
WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.bucket = 'landing' AND o.path = lp.file_path)
  AND lp.fetch_seq = (SELECT min(l2.fetch_seq) FROM lp l2 WHERE l2.file_path = lp.file_path)"""

LANDING_HISTORY_VIEW = "WITH " + LP_CTE + f""", {DL_CTE},
allv AS (
  SELECT source_identity, file_hash, file_path, 'prior' AS origin, 0 AS o, epoch_us(ingested_at) AS t, 0 AS s FROM dl
  UNION ALL SELECT source_identity, file_hash, file_path, 'new', 1, 0, fetch_seq FROM lp
)
SELECT source_identity, file_hash, file_path, origin,
  row_number() OVER (PARTITION BY source_identity ORDER BY o DESC, t DESC, s DESC, file_hash DESC) = 1 AS is_latest
FROM allv"""

LAND_RERUN = "WITH " + LF_CTE + """
SELECT CASE WHEN status = 'failed' THEN 'failed' ELSE 'unchanged' END AS status, count(*) AS fetches
FROM lf GROUP BY 1"""
