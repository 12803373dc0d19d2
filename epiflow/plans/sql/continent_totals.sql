-- Cases, population and cases per million per continent of the looked-up locations.
WITH pop AS (
  SELECT location, population, continent FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
    FROM populations WHERE population IS NOT NULL
  ) WHERE rn = 1
), t AS (
  SELECT location, SUM(new_cases) AS s FROM case_reports
  WHERE location IS NOT NULL AND new_cases IS NOT NULL GROUP BY location
)
SELECT pop.continent,
       CAST(SUM(t.s) AS BIGINT) AS total_cases,
       CAST(SUM(pop.population) AS BIGINT) AS population,
       CASE WHEN SUM(pop.population) = 0 THEN NULL
            ELSE CAST(SUM(t.s) AS DOUBLE) / SUM(pop.population) * 1000000 END AS cases_per_million
FROM t JOIN pop ON t.location = pop.location
GROUP BY pop.continent
