-- Risk band of the top-1 share of partners and chapters.
WITH market_groups AS (
    SELECT destination AS k1, destination_name AS k2, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary GROUP BY ALL
),
product_groups AS (
    SELECT hs_chapter AS k1, chapter_name AS k2, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary WHERE hs_chapter IS NOT NULL GROUP BY ALL
),
firsts AS (
    SELECT 'market' AS dimension,
           (SELECT CAST(value AS DOUBLE) * 100.0 / nullif((SELECT CAST(sum(value) AS DOUBLE) FROM market_groups), 0)
            FROM market_groups ORDER BY value DESC NULLS LAST, k1 ASC NULLS LAST, k2 ASC NULLS LAST LIMIT 1) AS share
    UNION ALL
    SELECT 'product',
           (SELECT CAST(value AS DOUBLE) * 100.0 / nullif((SELECT CAST(sum(value) AS DOUBLE) FROM product_groups), 0)
            FROM product_groups ORDER BY value DESC NULLS LAST, k1 ASC NULLS LAST, k2 ASC NULLS LAST LIMIT 1)
),
top1 AS (
    SELECT dimension, coalesce(sign(share) * floor(abs(share) * 100 + 0.5) / 100, 0) AS top1_pct FROM firsts
)
SELECT dimension, top1_pct,
       CASE WHEN top1_pct >= 50 THEN 'High Risk' WHEN top1_pct >= 30 THEN 'Moderate Risk' ELSE 'Diversified' END AS risk_level
FROM top1
