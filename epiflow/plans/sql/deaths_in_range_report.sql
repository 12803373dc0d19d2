-- Deaths per location between 2020-03-01 and 2020-03-31 from raw lines.
WITH l AS (
  SELECT source_file, line_no, line,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM report_lines WHERE line <> ''
), d AS (
  SELECT *,
         CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[1] AS DATE) END AS day,
         CASE WHEN regexp_matches(f[3], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS cases,
         CASE WHEN regexp_matches(f[4], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS deaths
  FROM l WHERE f[1] IS DISTINCT FROM 'date'
)
SELECT f[2] AS location, CAST(SUM(deaths) AS BIGINT) AS total_deaths
FROM d
WHERE len(f) >= 4 AND day BETWEEN DATE '2020-03-01' AND DATE '2020-03-31' AND deaths IS NOT NULL
GROUP BY f[2]
