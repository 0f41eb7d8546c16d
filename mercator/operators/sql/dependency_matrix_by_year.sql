-- The dependency matrix for every year and flow.
WITH pairs AS (
    SELECT year, trade_type, province, destination, destination_name, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    WHERE province IS NOT NULL AND province <> 'Canada (Total)' AND year IS NOT NULL AND trade_type IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, CAST(value AS DOUBLE) * 100.0
              / nullif(CAST(sum(value) OVER (PARTITION BY year, trade_type, province) AS DOUBLE), 0) AS share
    FROM pairs
)
SELECT CAST(year AS INTEGER) AS year, trade_type, province, destination, destination_name, value,
       sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct_of_province_total
FROM shares
WHERE value > 0
