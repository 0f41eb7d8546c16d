-- Partner concentration ratios and risk for every province (national included) and flow.
WITH groups AS (
    SELECT province, trade_type, destination AS k1, destination_name AS k2, sum(value) AS value
    FROM chapter_summary WHERE province IS NOT NULL AND trade_type IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT province, trade_type,
           row_number() OVER (PARTITION BY province, trade_type ORDER BY value DESC NULLS LAST, k1 NULLS LAST, k2 NULLS LAST) AS rn,
           CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER (PARTITION BY province, trade_type) AS DOUBLE), 0) AS share
    FROM groups
),
sums AS (
    SELECT province, trade_type,
           coalesce(sum(sign(share) * floor(abs(share) * 100 + 0.5) / 100) FILTER (WHERE rn <= 1), 0) AS s1,
           coalesce(sum(sign(share) * floor(abs(share) * 100 + 0.5) / 100) FILTER (WHERE rn <= 3), 0) AS s3,
           coalesce(sum(sign(share) * floor(abs(share) * 100 + 0.5) / 100) FILTER (WHERE rn <= 5), 0) AS s5
    FROM ranked GROUP BY ALL
),
rounded AS (
    SELECT province, trade_type,
           sign(s1) * floor(abs(s1) * 100 + 0.5) / 100 AS top1_pct,
           sign(s3) * floor(abs(s3) * 100 + 0.5) / 100 AS top3_pct,
           sign(s5) * floor(abs(s5) * 100 + 0.5) / 100 AS top5_pct
    FROM sums
)
SELECT *, CASE WHEN top1_pct >= 50 THEN 'High Risk' WHEN top1_pct >= 30 THEN 'Moderate Risk' ELSE 'Diversified' END AS risk_level
FROM rounded
