-- Per day, World rows against all other locations.
WITH s AS (
  SELECT date,
         CAST(COALESCE(SUM(new_cases) FILTER (WHERE location = 'World'), 0) AS BIGINT) AS world_cases,
         CAST(COALESCE(SUM(new_cases) FILTER (WHERE location <> 'World'), 0) AS BIGINT) AS other_cases,
         CAST(COALESCE(SUM(new_deaths) FILTER (WHERE location = 'World'), 0) AS BIGINT) AS world_deaths,
         CAST(COALESCE(SUM(new_deaths) FILTER (WHERE location <> 'World'), 0) AS BIGINT) AS other_deaths
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
  GROUP BY date
)
SELECT *, world_cases = other_cases AND world_deaths = other_deaths AS consistent FROM s
