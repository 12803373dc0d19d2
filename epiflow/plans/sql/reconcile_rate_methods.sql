-- Sum-then-divide against divide-then-sum cases per million for every location.
WITH pop AS (
  SELECT location, population, continent FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
    FROM populations WHERE population IS NOT NULL
  ) WHERE rn = 1
), t AS (
  SELECT c.location,
         CASE WHEN pop.population = 0 THEN NULL
              ELSE CAST(SUM(c.new_cases) AS DOUBLE) / pop.population * 1000000 END AS per_total,
         SUM(CASE WHEN pop.population = 0 THEN NULL
                  ELSE CAST(c.new_cases AS DOUBLE) * 1000000 / pop.population END) AS per_row
  FROM case_reports c JOIN pop ON c.location = pop.location
  WHERE c.new_cases IS NOT NULL
  GROUP BY c.location, pop.population
)
SELECT location, per_total, per_row,
       CASE WHEN per_total IS NULL AND per_row IS NULL THEN 'match'
            WHEN per_total IS NOT NULL AND per_row IS NOT NULL
             AND abs(per_total - per_row) <= 1e-9 * greatest(abs(per_total), abs(per_row)) THEN 'match'
            ELSE 'differs' END AS status
FROM t
