-- Reporting locations against locations with a population.
WITH r AS (
  SELECT location, COUNT(*) AS n FROM case_reports WHERE location IS NOT NULL GROUP BY location
), p AS (
  SELECT DISTINCT location FROM populations WHERE population IS NOT NULL
)
SELECT COALESCE(r.location, p.location) AS location,
       CASE WHEN r.location IS NOT NULL AND p.location IS NOT NULL THEN 'both'
            WHEN r.location IS NOT NULL THEN 'reports_only'
            ELSE 'population_only' END AS status,
       COALESCE(r.n, 0) AS report_rows
FROM r FULL OUTER JOIN p ON r.location = p.location
