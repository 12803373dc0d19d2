-- Per location: cases of rows arriving within 14 days of their day, and the number of later rows.
WITH r AS (
  SELECT location, new_cases,
         CAST(floor(epoch(reported_at) / 86400) AS BIGINT) - (date - DATE '1970-01-01') AS delay
  FROM case_reports
  WHERE date IS NOT NULL AND location IS NOT NULL AND new_cases IS NOT NULL
)
SELECT location,
       CAST(COALESCE(SUM(new_cases) FILTER (WHERE delay <= 14), 0) AS BIGINT) AS on_time_cases,
       COUNT(*) FILTER (WHERE delay > 14) AS late_rows
FROM r GROUP BY location
