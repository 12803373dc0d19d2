-- One population per location from the raw listing read as quoted CSV.
WITH pl AS (
  SELECT line_no,
         list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END
         ) AS p
  FROM population_lines WHERE line <> ''
), pk AS (
  SELECT line_no, p[2] AS location,
         CASE WHEN regexp_matches(p[5], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(p[5]) AS BIGINT) END AS population
  FROM pl WHERE p[1] IS DISTINCT FROM 'countriesAndTerritories' AND len(p) = 5
), pop AS (
  SELECT location, population, line_no FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
    FROM pk WHERE population IS NOT NULL
  ) WHERE rn = 1
)
SELECT location, population, line_no FROM pop
