-- The median of each location's last seven daily counts, for the 14 days after 2020-12-17.
WITH known AS (
  SELECT DISTINCT location FROM case_reports WHERE date <= DATE '2020-12-17' AND location <> 'World'
), week AS (
  SELECT location, CAST(DATE '2020-12-17' - CAST(i AS INTEGER) AS DATE) AS date FROM known, range(7) t(i)
), counts AS (
  SELECT w.location, w.date, COALESCE(SUM(r.new_cases), 0) AS new_cases
  FROM week w LEFT JOIN case_reports r ON r.location = w.location AND r.date = w.date GROUP BY ALL
), level AS (
  SELECT location, GREATEST(CAST(median(new_cases) AS DOUBLE), 0) AS forecast FROM counts GROUP BY location
)
SELECT location, CAST(DATE '2020-12-17' + CAST(i AS INTEGER) AS DATE) AS date, forecast FROM level, range(1, 15) t(i)
