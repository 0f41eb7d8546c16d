-- Headings of the selected chapter: with no chapter chosen, no rows.
SELECT CAST(NULL AS VARCHAR) AS code, CAST(NULL AS VARCHAR) AS description, CAST(NULL AS DECIMAL(38, 2)) AS value
WHERE false
