-- Locations listed twice or more, whether their populations disagree, and the kept value.
WITH k AS (
  SELECT location, COUNT(*) AS n_rows, COUNT(DISTINCT population) AS n_values
  FROM populations WHERE location IS NOT NULL
  GROUP BY location HAVING COUNT(*) >= 2
)
SELECT k.location, k.n_rows, k.n_values, k.n_values > 1 AS conflicting,
       (SELECT p.population FROM populations p
        WHERE p.location = k.location AND p.population IS NOT NULL
        ORDER BY p.row_pos DESC LIMIT 1) AS kept_population
FROM k
