"""DuckDB statements of the run-request jobs (validation, month chunks, search plan).

Each statement reads views named after the tables and returns the same rows as the
job of the same name.
"""

from docflow.plans.landing_sql import trim

#: Validated run requests as relation ``v``.
_VALID = rf"""
r AS (
  SELECT run_id, {trim('start_date')} AS s, {trim('end_date')} AS e, {trim('partition_months')} AS m,
         lower({trim('refresh_existing')}) AS f, {trim('body_filter')} AS bf
  FROM run_requests
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND s NOT LIKE '0000%'
         THEN try_strptime(s, '%Y-%m-%d')::DATE END AS sd,
    CASE WHEN regexp_full_match(e, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND e NOT LIKE '0000%'
         THEN try_strptime(e, '%Y-%m-%d')::DATE END AS ed,
    CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS mo
  FROM r
),
v AS (
  SELECT *,
    CASE WHEN s IS NULL OR e IS NULL OR s = '' OR e = '' THEN 'missing_date'
         WHEN sd IS NULL OR ed IS NULL THEN 'bad_date'
         WHEN sd > ed THEN 'reversed_range'
         WHEN mo IS NULL OR mo < 1 THEN 'bad_months' END AS reason
  FROM p
)"""

_CHUNKS = _VALID + r""",
c AS (
  SELECT run_id, sd, ed, mo, bf,
    unnest(generate_series(0, ((year(ed) * 12 + month(ed)) - (year(sd) * 12 + month(sd))) // mo)) AS k
  FROM v WHERE reason IS NULL
),
ch AS (
  SELECT run_id, bf, k::INTEGER AS chunk_no,
    greatest(date_trunc('month', sd) + to_months(k * mo), sd)::DATE AS ps,
    least((date_trunc('month', sd) + to_months((k + 1) * mo) - INTERVAL 1 DAY)::DATE, ed) AS pe
  FROM c
)"""

VALIDATE_RUN_REQUESTS = "WITH " + _VALID + """
SELECT run_id, reason IS NULL AS valid, reason, sd AS start_date, ed AS end_date, mo AS months,
       coalesce(f IN ('true', '1', 'yes', 'on'), false) AS refresh
FROM v"""

GENERATE_PARTITIONS = "WITH " + _CHUNKS + """
SELECT run_id, chunk_no, ps AS partition_start, pe AS partition_end, strftime(ps, '%Y-%m') AS partition_date FROM ch"""

PLAN_SEARCHES = "WITH " + _CHUNKS + rf"""
SELECT ch.run_id, strftime(ps, '%Y-%m') AS partition_date, strftime(ps, '%Y-%m-%d') AS partition_start,
  strftime(pe, '%Y-%m-%d') AS partition_end, b.body,
  'https://www.decisions-portal.example/en/search/?decisions=1&from=' || strftime(ps, '%d') || '%2F' || strftime(ps, '%m')
    || '%2F' || strftime(ps, '%Y') || '&to=' || strftime(pe, '%d') || '%2F' || strftime(pe, '%m') || '%2F'
    || strftime(pe, '%Y') || '&legislationsub=&body=' || b.site_code AS search_url
FROM ch JOIN bodies b
  ON ch.bf IS NULL OR ch.bf = ''
  OR list_contains(list_transform(string_split(ch.bf, ','), lambda x: {trim('x')}), b.body)"""

RUN_REQUEST_REJECTIONS = "WITH " + _VALID + """
SELECT reason, count(*) AS runs,
  sum(CASE WHEN reason IS NULL THEN ((year(ed) * 12 + month(ed)) - (year(sd) * 12 + month(sd))) // mo + 1 ELSE 0 END)::BIGINT AS chunks
FROM v GROUP BY reason"""
