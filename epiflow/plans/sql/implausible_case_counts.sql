-- Rows with over 100 times the lower median of the location's rows within seven days.
WITH r AS (
  SELECT * FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL AND new_cases IS NOT NULL
), t AS (
  SELECT d.location, d.date, CAST(quantile_disc(r.new_cases, 0.5) AS BIGINT) AS typical_cases
  FROM (SELECT location, date FROM r GROUP BY ALL HAVING MAX(new_cases) > 100) d
  JOIN r ON r.location = d.location AND r.date BETWEEN d.date - 7 AND d.date + 7
  GROUP BY ALL
)
SELECT report_id, date, location, new_cases, typical_cases
FROM r JOIN t USING (location, date)
WHERE new_cases > 100 * GREATEST(typical_cases, 1)
