-- Cases and deaths per location and Monday-based week.
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
FROM case_reports
WHERE date IS NOT NULL AND location IS NOT NULL
GROUP BY location, week_start
