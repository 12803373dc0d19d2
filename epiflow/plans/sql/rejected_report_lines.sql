-- Raw report lines failing a check, with the first failed check.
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
), r AS (
  SELECT source_file, line_no, line,
         CASE WHEN len(f) <> 4 THEN 'field_count'
              WHEN day IS NULL THEN 'bad_date'
              WHEN cases IS NULL THEN 'bad_cases'
              WHEN deaths IS NULL THEN 'bad_deaths' END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
