-- Deaths per location between 2020-03-01 and 2020-03-31 inclusive.
SELECT location, CAST(SUM(new_deaths) AS BIGINT) AS total_deaths
FROM case_reports
WHERE date BETWEEN DATE '2020-03-01' AND DATE '2020-03-31'
  AND location IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY location
