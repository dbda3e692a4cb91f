"""Reference SQL (DuckDB dialect) for catalogue checks and run-log reports, used by the tests."""

from __future__ import annotations

CITY_CATALOG_VALIDATE_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM city_catalogue)
SELECT * FROM (VALUES
  ('null_id', (SELECT count(*) FROM c WHERE id IS NULL)),
  ('fractional_id', (SELECT count(*) FROM c WHERE id <> floor(id))),
  ('repeated_id', (SELECT count(*) FROM c WHERE id IS NOT NULL AND same_id > 1)),
  ('blank_name', (SELECT count(*) FROM c WHERE name IS NULL OR regexp_matches(name, '^\\s*$'))),
  ('padded_name', (SELECT count(*) FROM c WHERE name IS NOT NULL AND NOT regexp_matches(name, '^\\s*$')
                   AND regexp_matches(name, '^\\s|\\s$'))),
  ('bad_country', (SELECT count(*) FROM c WHERE country IS NULL OR NOT regexp_matches(country, '^[A-Z]{2}$')))
) t("check", row_count)
"""

_FIELDS = "string_split(line, '|')"

RUN_LOG_PARSE_SQL = f"""
WITH p AS (
  SELECT line, {_FIELDS} AS f FROM run_log_lines
),
t AS (
  SELECT
    timezone('UTC', try_strptime(f[1], '%Y%m%dT%H%M%SZ')) AS started,
    timezone('UTC', try_strptime(f[2], '%Y%m%dT%H%M%SZ')) AS ended,
    f[3] AS delta_name,
    CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS delta_rows,
    CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS rows_before,
    CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS rows_after,
    f[7] AS status,
    len(f) AS n
  FROM p
)
SELECT started, ended, delta_name, delta_rows, rows_before, rows_after, status FROM t
WHERE n = 7 AND started IS NOT NULL AND ended IS NOT NULL AND delta_rows IS NOT NULL
  AND rows_before IS NOT NULL AND rows_after IS NOT NULL AND status IN ('FIN', 'FAILED')
"""

RUN_LOG_CONTINUITY_SQL = f"""
SELECT *, rows_before - lag(rows_after) OVER (
  PARTITION BY substr(delta_name, 17)
  ORDER BY started, ended, delta_name, delta_rows, rows_before, rows_after, status
) AS gap
FROM (SELECT DISTINCT * FROM ({RUN_LOG_PARSE_SQL}))
"""

RUN_LOG_SUMMARY_SQL = f"""
SELECT status, count(*) AS runs, sum(delta_rows)::BIGINT AS delta_rows,
  sum(rows_after - rows_before)::BIGINT AS growth,
  max(CAST(epoch(ended) - epoch(started) AS BIGINT)) AS max_duration_s,
  count(*) FILTER (WHERE ended = started) AS zero_duration
FROM ({RUN_LOG_PARSE_SQL}) GROUP BY status
"""
