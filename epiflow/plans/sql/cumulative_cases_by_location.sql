-- Running totals per location over the days it reported.
WITH d AS (
  SELECT location, date, COALESCE(SUM(new_cases), 0) AS c, COALESCE(SUM(new_deaths), 0) AS x
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY location, date
)
SELECT a.location, a.date,
       CAST(SUM(b.c) AS BIGINT) AS cumulative_cases,
       CAST(SUM(b.x) AS BIGINT) AS cumulative_deaths
FROM d a JOIN d b ON a.location = b.location AND b.date <= a.date
GROUP BY a.location, a.date
