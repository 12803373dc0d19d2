-- Rows equal in day, location and counts, seen twice or more.
SELECT date, location, new_cases, new_deaths, COUNT(*) AS copies,
       MIN(reported_at) AS first_reported_at, MAX(reported_at) AS last_reported_at
FROM case_reports
GROUP BY date, location, new_cases, new_deaths
HAVING COUNT(*) >= 2
