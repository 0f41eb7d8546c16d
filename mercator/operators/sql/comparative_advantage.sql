-- Revealed comparative advantage of every province and chapter in exports, per year.
WITH sums AS (
    SELECT year, province, hs_chapter, coalesce(sum(value), 0) AS value
    FROM trade_fact
    WHERE trade_type = 'Export' AND year IS NOT NULL AND hs_chapter IS NOT NULL AND province <> 'Canada (Total)'
    GROUP BY ALL
),
shares AS (
    SELECT *,
           CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY year, province) AS DOUBLE), 0) AS province_share,
           CAST(sum(value) OVER (PARTITION BY year, hs_chapter) AS DOUBLE)
           / nullif(CAST(sum(value) OVER (PARTITION BY year) AS DOUBLE), 0) AS overall_share
    FROM sums
)
SELECT year, province, hs_chapter, CAST(value AS DECIMAL(38, 2)) AS value, province_share, overall_share,
       province_share / nullif(overall_share, 0) AS rca
FROM shares
