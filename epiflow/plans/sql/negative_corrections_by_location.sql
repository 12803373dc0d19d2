-- Downward corrections per location.
SELECT location, COUNT(*) AS n_corrections,
       CAST(COALESCE(SUM(CASE WHEN new_cases < 0 THEN new_cases END), 0) AS BIGINT) AS negative_cases,
       CAST(COALESCE(SUM(CASE WHEN new_deaths < 0 THEN new_deaths END), 0) AS BIGINT) AS negative_deaths
FROM case_reports
WHERE location IS NOT NULL AND (new_cases < 0 OR new_deaths < 0)
GROUP BY location
