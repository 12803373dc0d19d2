-- Daily new cases per million per location with a population.
WITH pop AS (
  SELECT location, population FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
    FROM populations WHERE population IS NOT NULL
  ) WHERE rn = 1
), d AS (
  SELECT location, date, CAST(SUM(new_cases) AS BIGINT) AS new_cases
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY location, date
)
SELECT d.location, d.date, d.new_cases,
       CASE WHEN pop.population = 0 THEN NULL
            ELSE CAST(d.new_cases AS DOUBLE) / pop.population * 1000000 END AS cases_per_million
FROM d JOIN pop ON d.location = pop.location
