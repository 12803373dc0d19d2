-- Deaths per location for each valid stored range request.
WITH v AS (
  SELECT request_id,
         CASE WHEN regexp_matches(start_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(start_text AS DATE) END AS s,
         CASE WHEN regexp_matches(end_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(end_text AS DATE) END AS e
  FROM range_requests
), st AS (
  SELECT request_id,
         CASE WHEN s IS NULL OR e IS NULL THEN 'unparsable'
              WHEN s > e THEN 'reversed'
              WHEN s < DATE '2020-01-01' OR e > DATE '2020-04-08' THEN 'out_of_coverage'
              ELSE 'ok' END AS status,
         s AS start_date, e AS end_date
  FROM v
)
SELECT st.request_id, c.location, CAST(SUM(c.new_deaths) AS BIGINT) AS total_deaths
FROM st JOIN case_reports c ON c.date BETWEEN st.start_date AND st.end_date
WHERE st.status = 'ok' AND c.location IS NOT NULL AND c.new_deaths IS NOT NULL
GROUP BY st.request_id, c.location
