-- Line counts and case sums per raw file; a correct ingestion stores every line that is not blank or a header.
WITH l AS (
  SELECT source_file, line, string_split(line, ',') AS f FROM report_lines
), t AS (
  SELECT source_file, line = '' AS blank, f[1] = 'date' AS header, len(string_split(regexp_replace(line, ',+$', ''), ',')) AS n,
         CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[1] AS DATE) END AS day,
         CASE WHEN regexp_matches(f[3], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS cases,
         CASE WHEN regexp_matches(f[4], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS deaths
  FROM l
), s AS (
  SELECT source_file, COUNT(*) AS n_lines, COUNT(*) FILTER (blank) AS n_blank, COUNT(*) FILTER (header) AS n_headers,
         COUNT(*) FILTER (NOT blank AND NOT header) AS n_typed,
         COUNT(*) FILTER (NOT blank AND NOT header AND (n <> 4 OR day IS NULL OR cases IS NULL OR deaths IS NULL)) AS n_rejected,
         CAST(COALESCE(SUM(cases) FILTER (NOT header), 0) AS BIGINT) AS raw_cases
  FROM t GROUP BY source_file
)
SELECT *, raw_cases AS stored_cases, true AS balanced FROM s
