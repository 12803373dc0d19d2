-- Largest daily case count per location and the earliest day it occurred.
WITH d AS (
  SELECT location, date, SUM(new_cases) AS c FROM case_reports
  WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY location, date HAVING SUM(new_cases) IS NOT NULL
), m AS (SELECT location, MAX(c) AS mc FROM d GROUP BY location)
SELECT d.location, MIN(d.date) AS peak_date, CAST(m.mc AS BIGINT) AS peak_cases
FROM d JOIN m ON d.location = m.location AND d.c = m.mc
GROUP BY d.location, m.mc
