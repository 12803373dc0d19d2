-- Names equal after trimming, NFC composition and lower-casing, with two or more spellings.
WITH n AS (
  SELECT location, COUNT(*) AS n FROM case_reports WHERE location IS NOT NULL GROUP BY location
), k AS (
  SELECT lower(nfc_normalize(regexp_replace(location, '^\s+|\s+$', '', 'g'))) AS location_key, location, n FROM n
)
SELECT location_key, list_sort(list(location)) AS spellings, CAST(SUM(n) AS BIGINT) AS n_rows
FROM k GROUP BY location_key HAVING COUNT(*) >= 2
