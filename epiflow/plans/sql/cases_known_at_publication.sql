-- For each published figure, our cases up to its day, split by whether they had arrived by then.
SELECT f.figure_id, any_value(f.location) AS location, any_value(f.as_of) AS as_of, any_value(f.cumulative_cases) AS published,
       CAST(coalesce(sum(c.new_cases) FILTER (c.arrived <= f.as_of), 0) AS BIGINT) AS known_cases,
       CAST(coalesce(sum(c.new_cases) FILTER (c.arrived > f.as_of), 0) AS BIGINT) AS later_cases
FROM external_figures f
LEFT JOIN (SELECT location, date, new_cases, CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS arrived FROM case_reports) c
  ON c.location = f.location AND c.date <= f.as_of
GROUP BY f.figure_id
