-- Cases per million as a sum of per-row rates.
WITH pop AS (
  SELECT location, population, continent FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
    FROM populations WHERE population IS NOT NULL
  ) WHERE rn = 1
)
SELECT c.location,
       SUM(CASE WHEN pop.population = 0 THEN NULL
                ELSE CAST(c.new_cases AS DOUBLE) * 1000000 / pop.population END) AS cases_per_million
FROM case_reports c JOIN pop ON c.location = pop.location
WHERE c.new_cases IS NOT NULL
GROUP BY c.location
