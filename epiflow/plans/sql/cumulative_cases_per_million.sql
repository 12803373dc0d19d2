-- Cumulative cases per million per location and reported day.
WITH pop AS (
  SELECT location, population FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
    FROM populations WHERE population IS NOT NULL
  ) WHERE rn = 1
), d AS (
  SELECT location, date, COALESCE(SUM(new_cases), 0) AS c
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY location, date
), cum AS (
  SELECT a.location, a.date, CAST(SUM(b.c) AS BIGINT) AS cumulative_cases
  FROM d a JOIN d b ON a.location = b.location AND b.date <= a.date
  GROUP BY a.location, a.date
)
SELECT cum.location, cum.date, cum.cumulative_cases,
       CASE WHEN pop.population = 0 THEN NULL
            ELSE CAST(cum.cumulative_cases AS DOUBLE) / pop.population * 1000000 END AS cases_per_million
FROM cum JOIN pop ON cum.location = pop.location
