-- Partner concentration of every chapter, heading and commodity, with and without national rows.
WITH scoped AS (
    SELECT 'all' AS scope, * FROM trade_fact WHERE hs_code IS NOT NULL
    UNION ALL
    SELECT 'provincial', * FROM trade_fact WHERE hs_code IS NOT NULL AND province <> 'Canada (Total)'
),
levels AS (
    SELECT scope, trade_type, 'total' AS level, NULL AS code, destination, value FROM scoped
    UNION ALL SELECT scope, trade_type, 'chapter', hs_chapter, destination, value FROM scoped
    UNION ALL SELECT scope, trade_type, 'heading', hs_heading, destination, value FROM scoped
    UNION ALL SELECT scope, trade_type, 'commodity', hs_code, destination, value FROM scoped
),
partners AS (SELECT scope, trade_type, level, code, destination, sum(value) AS value FROM levels GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scope, trade_type, level, code ORDER BY value DESC NULLS LAST) AS rn,
           CAST(value AS DOUBLE) * 100.0
           / nullif(CAST(sum(value) OVER (PARTITION BY scope, trade_type, level, code) AS DOUBLE), 0) AS share
    FROM partners
),
sums AS (
    SELECT scope, trade_type, level, code, CAST(sum(value) AS DECIMAL(38, 2)) AS total_value, count(*) AS partners,
           coalesce(sum(sign(share) * floor(abs(share) * 100 + 0.5) / 100) FILTER (WHERE rn <= 1), 0) AS s1,
           coalesce(sum(sign(share) * floor(abs(share) * 100 + 0.5) / 100) FILTER (WHERE rn <= 3), 0) AS s3,
           coalesce(sum(sign(share) * floor(abs(share) * 100 + 0.5) / 100) FILTER (WHERE rn <= 5), 0) AS s5
    FROM ranked GROUP BY ALL
)
SELECT scope, trade_type, level, code, total_value, partners,
       sign(s1) * floor(abs(s1) * 100 + 0.5) / 100 AS top1_pct,
       sign(s3) * floor(abs(s3) * 100 + 0.5) / 100 AS top3_pct,
       sign(s5) * floor(abs(s5) * 100 + 0.5) / 100 AS top5_pct,
       CASE WHEN s1 >= 50 THEN 'High Risk' WHEN s1 >= 30 THEN 'Moderate Risk' ELSE 'Diversified' END AS risk_level
FROM sums
