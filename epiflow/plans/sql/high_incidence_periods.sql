-- Unbroken periods with at least 50 cases in seven days per 100,000 inhabitants.
WITH daily AS (
  SELECT location, date, SUM(new_cases) AS new_cases FROM case_reports
  WHERE date IS NOT NULL AND location IS NOT NULL GROUP BY ALL
), days AS (
  SELECT location, CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM daily GROUP BY location
), p AS (
  SELECT location, arg_max(population, row_pos) AS population
  FROM populations WHERE population IS NOT NULL GROUP BY location
), w AS (
  SELECT location, date, population, COALESCE(new_cases, 0) AS new_cases,
         SUM(COALESCE(new_cases, 0)) OVER (PARTITION BY location ORDER BY date ROWS 6 PRECEDING) AS week_cases
  FROM days LEFT JOIN daily USING (location, date) JOIN p USING (location) WHERE population > 0
), high AS (
  SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS run
  FROM w WHERE week_cases * 100000 >= 50 * population
)
SELECT location, MIN(date) AS start_date, MAX(date) AS end_date, CAST(SUM(new_cases) AS BIGINT) AS total_cases,
       FIRST(date ORDER BY week_cases DESC, date) AS peak_date,
       CAST(MAX(week_cases) AS DOUBLE) * 100000 / population AS peak_incidence
FROM high GROUP BY location, population, run
