-- Files whose lines repeat an earlier-received file's lines exactly.
WITH files AS (
  SELECT source_file, MIN(received_at) AS received_at, COUNT(*) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM report_lines GROUP BY source_file
), g AS (
  SELECT *,
         FIRST_VALUE(source_file) OVER (PARTITION BY n_lines, content ORDER BY received_at, source_file) AS original_file,
         COUNT(*) OVER (PARTITION BY n_lines, content) AS n_files
  FROM files
)
SELECT source_file, original_file, n_lines FROM g
WHERE n_files >= 2 AND source_file <> original_file
