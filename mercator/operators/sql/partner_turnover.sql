-- Partners of each flow, province and year, and those gained and lost since the year before.
WITH partners AS (
    SELECT DISTINCT trade_type, province, year, destination FROM clean_fact
    WHERE destination IS NOT NULL AND province <> 'Canada (Total)'
),
years AS (SELECT trade_type, province, year, count(*) AS partners FROM partners GROUP BY ALL),
kept AS (
    SELECT trade_type, province, year, count(*) AS n
    FROM partners JOIN (SELECT trade_type, province, year + 1 AS year, destination FROM partners) USING (trade_type, province, year, destination)
    GROUP BY ALL
)
SELECT y.trade_type, y.province, y.year, y.partners,
       CASE WHEN b.partners IS NOT NULL THEN y.partners - coalesce(k.n, 0) END AS gained,
       b.partners - coalesce(k.n, 0) AS lost
FROM years y
LEFT JOIN years b ON b.trade_type = y.trade_type AND b.province = y.province AND b.year = y.year - 1
LEFT JOIN kept k ON k.trade_type = y.trade_type AND k.province = y.province AND k.year = y.year
