-- Report rows missing a required value, with the first missing one.
SELECT report_id,
       CASE WHEN date IS NULL THEN 'null_date'
            WHEN location IS NULL THEN 'null_location'
            WHEN new_cases IS NULL THEN 'null_cases'
            ELSE 'null_deaths' END AS reason
FROM case_reports
WHERE date IS NULL OR location IS NULL OR new_cases IS NULL OR new_deaths IS NULL
