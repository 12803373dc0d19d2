-- Weekly cases per location against the calendar week before.
WITH w AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(SUM(new_cases) AS BIGINT) AS new_cases
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY location, week_start
)
SELECT a.location, a.week_start, a.new_cases, b.new_cases AS previous_week_cases,
       CASE WHEN b.new_cases > 0 THEN CAST(a.new_cases AS DOUBLE) / b.new_cases END AS growth_ratio
FROM w a LEFT JOIN w b ON a.location = b.location AND b.week_start = a.week_start - 7
