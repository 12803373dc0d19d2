-- One gap-free daily series per location, spellings merged, with running totals and rates.
WITH r AS (
  SELECT lower(nfc_normalize(regexp_replace(location, '^\s+|\s+$', '', 'g'))) AS location_key,
         location, date, new_cases, new_deaths
  FROM case_reports WHERE date IS NOT NULL AND location IS NOT NULL
), names AS (
  SELECT location_key, location FROM r GROUP BY location_key, location
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location_key ORDER BY COUNT(*) DESC, location) = 1
), days AS (
  SELECT location_key, CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM r GROUP BY location_key
), daily AS (
  SELECT location_key, date, SUM(new_cases) AS new_cases, SUM(new_deaths) AS new_deaths
  FROM r GROUP BY location_key, date
), p AS (
  SELECT lower(nfc_normalize(regexp_replace(location, '^\s+|\s+$', '', 'g'))) AS location_key,
         arg_max(population, row_pos) AS population
  FROM populations WHERE population IS NOT NULL GROUP BY ALL
), s AS (
  SELECT location_key, date, location,
         CAST(COALESCE(new_cases, 0) AS BIGINT) AS new_cases,
         CAST(COALESCE(new_deaths, 0) AS BIGINT) AS new_deaths,
         CAST(SUM(COALESCE(new_cases, 0)) OVER (PARTITION BY location_key ORDER BY date) AS BIGINT) AS cumulative_cases,
         population
  FROM days JOIN names USING (location_key) LEFT JOIN daily USING (location_key, date) LEFT JOIN p USING (location_key)
)
SELECT *, CAST(cumulative_cases AS DOUBLE) / NULLIF(population, 0) * 1000000 AS cases_per_million FROM s
