-- Rows per delay in days from a report's day to the UTC day it arrived.
WITH r AS (
  SELECT CAST(CAST(floor(epoch(reported_at) / 86400) AS BIGINT) - (date - DATE '1970-01-01') AS INTEGER) AS delay_days
  FROM case_reports WHERE date IS NOT NULL
)
SELECT delay_days, COUNT(*) AS n_rows,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM r) AS share
FROM r GROUP BY delay_days
