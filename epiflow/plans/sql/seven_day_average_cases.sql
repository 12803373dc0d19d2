-- Sum of daily cases over the seven calendar days ending on each reported day, over 7.
WITH d AS (
  SELECT location, date, COALESCE(SUM(new_cases), 0) AS c
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY location, date
)
SELECT a.location, a.date, CAST(SUM(b.c) AS DOUBLE) / 7 AS avg_7d
FROM d a JOIN d b ON a.location = b.location AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.location, a.date
