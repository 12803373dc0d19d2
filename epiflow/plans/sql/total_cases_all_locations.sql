-- Windowed case totals per location, every location kept.
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM case_reports
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
  AND location IS NOT NULL AND new_cases IS NOT NULL
GROUP BY location
