-- Windowed case totals from raw lines, every line of a re-delivered copy left out.
WITH files AS (
  SELECT source_file, MIN(received_at) AS received_at, COUNT(*) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM report_lines GROUP BY source_file
), g AS (
  SELECT *,
         FIRST_VALUE(source_file) OVER (PARTITION BY n_lines, content ORDER BY received_at, source_file) AS original_file,
         COUNT(*) OVER (PARTITION BY n_lines, content) AS n_files
  FROM files
), resent AS (
  SELECT source_file FROM g WHERE n_files >= 2 AND source_file <> original_file
), l AS (
  SELECT source_file, line_no, line,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM report_lines WHERE line <> '' AND source_file NOT IN (SELECT source_file FROM resent)
), d AS (
  SELECT *,
         CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[1] AS DATE) END AS day,
         CASE WHEN regexp_matches(f[3], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS cases,
         CASE WHEN regexp_matches(f[4], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS deaths
  FROM l WHERE f[1] IS DISTINCT FROM 'date'
)
SELECT f[2] AS location, CAST(SUM(cases) AS BIGINT) AS total_cases
FROM d
WHERE len(f) = 4 AND day BETWEEN DATE '2020-01-01' AND DATE '2020-04-08' AND cases IS NOT NULL
GROUP BY f[2]
