-- One count of cases and deaths per location and day.
SELECT location, date,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
       COUNT(*) AS n_rows
FROM case_reports
WHERE date IS NOT NULL AND location IS NOT NULL
GROUP BY location, date
