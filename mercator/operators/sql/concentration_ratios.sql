-- Top-1, top-3 and top-5 sums of the rounded shares, for partners and chapters.
WITH market_groups AS (
    SELECT destination AS k1, destination_name AS k2, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary GROUP BY ALL
),
product_groups AS (
    SELECT hs_chapter AS k1, chapter_name AS k2, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary WHERE hs_chapter IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT 'market' AS dimension, value,
           row_number() OVER (ORDER BY value DESC NULLS LAST, k1 ASC NULLS LAST, k2 ASC NULLS LAST) AS rn,
           CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER () AS DOUBLE), 0) AS share
    FROM market_groups
    UNION ALL
    SELECT 'product', value,
           row_number() OVER (ORDER BY value DESC NULLS LAST, k1 ASC NULLS LAST, k2 ASC NULLS LAST),
           CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER () AS DOUBLE), 0)
    FROM product_groups
),
rounded AS (
    SELECT dimension, rn, sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct FROM ranked
),
dims AS (SELECT 'market' AS dimension UNION ALL SELECT 'product'),
sums AS (
    SELECT d.dimension,
           coalesce(sum(pct) FILTER (WHERE rn <= 1), 0) AS s1,
           coalesce(sum(pct) FILTER (WHERE rn <= 3), 0) AS s3,
           coalesce(sum(pct) FILTER (WHERE rn <= 5), 0) AS s5
    FROM dims d LEFT JOIN rounded r ON r.dimension = d.dimension
    GROUP BY d.dimension
)
SELECT dimension,
       sign(s1) * floor(abs(s1) * 100 + 0.5) / 100 AS top1_pct,
       sign(s3) * floor(abs(s3) * 100 + 0.5) / 100 AS top3_pct,
       sign(s5) * floor(abs(s5) * 100 + 0.5) / 100 AS top5_pct
FROM sums
