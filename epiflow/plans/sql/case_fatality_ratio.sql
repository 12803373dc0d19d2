-- Deaths over cases per location in the coverage window.
WITH t AS (
  SELECT location,
         CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS total_cases,
         CAST(COALESCE(SUM(new_deaths), 0) AS BIGINT) AS total_deaths
  FROM case_reports
  WHERE location IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
  GROUP BY location
)
SELECT location, total_cases, total_deaths,
       CASE WHEN total_cases > 0 THEN CAST(total_deaths AS DOUBLE) / total_cases END AS fatality_ratio
FROM t
