-- The first landing after which a partner holds at least half of a province's trade,
-- looked up in the state after every single landing.
WITH landings AS (
    SELECT landing_id, landed_at, file_path, row_number() OVER (ORDER BY landed_at, landing_id) AS step
    FROM landed_files WHERE file_path LIKE '%.json'
),
spans AS (
    SELECT *, lead(step) OVER (PARTITION BY file_path ORDER BY step) AS replaced FROM landings
),
sums AS (
    SELECT step, replaced, trade_type, province, destination, sum(value) AS value
    FROM landing_rows JOIN spans USING (landing_id)
    WHERE hs_chapter IS NOT NULL AND province IS NOT NULL AND province <> 'Canada (Total)'
    GROUP BY ALL
),
states AS (
    SELECT l.landing_id, l.landed_at, l.step, s.trade_type, s.province, s.destination,
           CAST(sum(s.value) AS DECIMAL(38, 2)) AS value
    FROM landings l JOIN sums s ON s.step <= l.step AND (s.replaced IS NULL OR l.step < s.replaced)
    GROUP BY ALL
),
shares AS (
    SELECT *, CAST(value AS DOUBLE) * 100.0
              / nullif(CAST(sum(value) OVER (PARTITION BY step, trade_type, province) AS DOUBLE), 0) AS share
    FROM states
)
SELECT trade_type, province, destination, landing_id, landed_at,
       sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct_of_province_total
FROM shares
WHERE value > 0 AND sign(share) * floor(abs(share) * 100 + 0.5) / 100 >= 50
QUALIFY row_number() OVER (PARTITION BY trade_type, province, destination ORDER BY step) = 1
