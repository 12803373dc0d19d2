-- Cases and cases per million of each location, each continent and the world, by week and overall.
WITH pop AS (
  SELECT location, population, continent FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
    FROM populations WHERE population IS NOT NULL
  ) WHERE rn = 1
), r AS (
  SELECT c.location, pop.continent, pop.population, c.new_cases, CAST(date_trunc('week', c.date) AS DATE) AS week_start
  FROM case_reports c LEFT JOIN pop ON pop.location = c.location
  WHERE c.location <> 'World' AND c.new_cases IS NOT NULL
), leveled AS (
  SELECT 'location' AS level, location AS l, continent AS c, * FROM r
  UNION ALL SELECT 'continent', NULL, continent, * FROM r WHERE continent IS NOT NULL
  UNION ALL SELECT 'world', NULL, NULL, * FROM r
), inhabitants AS (
  SELECT level, l, c, SUM(population) AS p
  FROM (SELECT DISTINCT level, l, c, location, population FROM leveled) GROUP BY level, l, c
), sums AS (
  SELECT level, l, c, week_start, SUM(new_cases) AS s, SUM(new_cases) FILTER (population IS NOT NULL) AS k
  FROM leveled WHERE week_start IS NOT NULL GROUP BY level, l, c, week_start
  UNION ALL
  SELECT level, l, c, NULL, SUM(new_cases), SUM(new_cases) FILTER (population IS NOT NULL) FROM leveled GROUP BY level, l, c
)
SELECT s.level, s.l AS location, s.c AS continent, s.week_start, CAST(s.s AS BIGINT) AS total_cases,
       CASE WHEN i.p > 0 THEN CAST(coalesce(s.k, 0) AS DOUBLE) / CAST(i.p AS DOUBLE) * 1000000 END AS cases_per_million
FROM sums s JOIN inhabitants i
  ON i.level = s.level AND i.l IS NOT DISTINCT FROM s.l AND i.c IS NOT DISTINCT FROM s.c
