-- Rows, rows arriving more than 14 days after their day, and the largest delay, per location.
WITH r AS (
  SELECT location,
         CAST(floor(epoch(reported_at) / 86400) AS BIGINT) - (date - DATE '1970-01-01') AS delay
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
)
SELECT location, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE delay > 14) AS n_late,
       CAST(MAX(delay) AS INTEGER) AS max_delay
FROM r GROUP BY location
