-- Cases per million from raw lines and the quoted-CSV population listing.
WITH l AS (
  SELECT source_file, line_no, line,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM report_lines WHERE line <> ''
), d AS (
  SELECT *,
         CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[1] AS DATE) END AS day,
         CASE WHEN regexp_matches(f[3], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS cases,
         CASE WHEN regexp_matches(f[4], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS deaths
  FROM l WHERE f[1] IS DISTINCT FROM 'date'
), pl AS (
  SELECT line_no,
         list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END
         ) AS p
  FROM population_lines WHERE line <> ''
), pk AS (
  SELECT line_no, p[2] AS location,
         CASE WHEN regexp_matches(p[5], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(p[5]) AS BIGINT) END AS population
  FROM pl WHERE p[1] IS DISTINCT FROM 'countriesAndTerritories' AND len(p) = 5
), pop AS (
  SELECT location, population, line_no FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
    FROM pk WHERE population IS NOT NULL
  ) WHERE rn = 1
), t AS (
  SELECT f[2] AS location, SUM(cases) AS s FROM d WHERE len(f) >= 3 AND cases IS NOT NULL GROUP BY f[2]
)
SELECT t.location,
       CASE WHEN pop.population = 0 THEN NULL
            ELSE CAST(t.s AS DOUBLE) / pop.population * 1000000 END AS cases_per_million
FROM t JOIN pop ON t.location = pop.location
