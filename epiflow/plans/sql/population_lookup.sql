-- Latest listed non-null population per location.
SELECT location, population, continent, row_pos
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY row_pos DESC) AS rn
  FROM populations WHERE population IS NOT NULL
) WHERE rn = 1
