-- Days back to the latest earlier reported day whose seven-day average is at most half of this one.
WITH d AS (
  SELECT location, date, COALESCE(SUM(new_cases), 0) AS c
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY location, date
), s AS (
  SELECT a.location, a.date, CAST(SUM(b.c) AS DOUBLE) / 7 AS avg_7d
  FROM d a JOIN d b ON a.location = b.location AND b.date BETWEEN a.date - 6 AND a.date
  GROUP BY a.location, a.date
)
SELECT a.location, a.date, a.avg_7d,
       CASE WHEN a.avg_7d > 0 THEN CAST(a.date - (
         SELECT MAX(b.date) FROM s b
         WHERE b.location = a.location AND b.date < a.date AND b.avg_7d <= a.avg_7d / 2
       ) AS INTEGER) END AS doubling_days
FROM s a
