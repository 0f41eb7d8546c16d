-- Each partner's share of each named province's value; positive pairs only.
WITH pairs AS (
    SELECT province, destination, destination_name, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    WHERE province IS NOT NULL AND province <> 'Canada (Total)'
    GROUP BY ALL
),
shares AS (
    SELECT *, CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER (PARTITION BY province) AS DOUBLE), 0) AS share
    FROM pairs
)
SELECT province, destination, destination_name, value,
       sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct_of_province_total
FROM shares
WHERE value > 0
ORDER BY province, value DESC
