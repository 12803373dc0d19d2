-- Windowed case totals, typed table against raw report files, per location within 5%.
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
), raw AS (
  SELECT f[2] AS location, CAST(SUM(cases) AS BIGINT) AS total_cases
  FROM d
  WHERE len(f) = 4 AND day BETWEEN DATE '2020-01-01' AND DATE '2020-04-08' AND cases IS NOT NULL
  GROUP BY f[2]
), typed AS (
  SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
  FROM case_reports
  WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
    AND location IS NOT NULL AND new_cases IS NOT NULL
  GROUP BY location
)
SELECT COALESCE(t.location, r.location) AS location, t.total_cases AS typed_cases, r.total_cases AS raw_cases,
       CASE WHEN r.location IS NULL THEN 'left_only'
            WHEN t.location IS NULL THEN 'right_only'
            WHEN abs(CAST(t.total_cases AS DOUBLE) - r.total_cases)
                 <= 0.05 * greatest(abs(CAST(t.total_cases AS DOUBLE)), abs(CAST(r.total_cases AS DOUBLE))) THEN 'match'
            ELSE 'differs' END AS status
FROM typed t FULL OUTER JOIN raw r ON t.location = r.location
