-- Rows whose number of copies differs between a landing and the one before it on its path.
WITH landings AS (
    SELECT landing_id, lag(landing_id) OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS replaced_landing_id
    FROM landed_files WHERE file_path LIKE '%.json'
),
compared AS (
    SELECT l.landing_id AS later, l.replaced_landing_id, r.* EXCLUDE (landing_id), 1 AS copies
    FROM landings l JOIN landing_rows r ON r.landing_id = l.landing_id
    WHERE l.replaced_landing_id IS NOT NULL
    UNION ALL
    SELECT l.landing_id, l.replaced_landing_id, r.* EXCLUDE (landing_id), -1
    FROM landings l JOIN landing_rows r ON r.landing_id = l.replaced_landing_id
)
SELECT * EXCLUDE (copies), CAST(sum(copies) AS BIGINT) AS change
FROM compared
GROUP BY ALL
HAVING sum(copies) <> 0
