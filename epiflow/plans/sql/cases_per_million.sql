-- Cases per million over all dates: per-location sum over the latest population.
WITH pop AS (
  SELECT location, population, continent FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
    FROM populations WHERE population IS NOT NULL
  ) WHERE rn = 1
), t AS (
  SELECT location, SUM(new_cases) AS s FROM case_reports
  WHERE location IS NOT NULL AND new_cases IS NOT NULL GROUP BY location
)
SELECT t.location,
       CASE WHEN pop.population = 0 THEN NULL
            ELSE CAST(t.s AS DOUBLE) / pop.population * 1000000 END AS cases_per_million
FROM t JOIN pop ON t.location = pop.location
