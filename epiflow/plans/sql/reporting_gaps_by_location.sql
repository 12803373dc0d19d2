-- First and last day, days reported and days missing in between, per location.
SELECT location, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS days_reported,
       CAST((MAX(date) - MIN(date) + 1) - COUNT(DISTINCT date) AS BIGINT) AS missing_days
FROM case_reports
WHERE date IS NOT NULL AND location IS NOT NULL
GROUP BY location
