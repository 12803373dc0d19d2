-- First day with a positive case count, and the positive cases of that day.
WITH p AS (
  SELECT location, date, new_cases FROM case_reports
  WHERE date IS NOT NULL AND location IS NOT NULL AND new_cases > 0
), m AS (SELECT location, MIN(date) AS d FROM p GROUP BY location)
SELECT m.location, m.d AS first_case_date, CAST(SUM(p.new_cases) AS BIGINT) AS first_day_cases
FROM m JOIN p ON p.location = m.location AND p.date = m.d
GROUP BY m.location, m.d
