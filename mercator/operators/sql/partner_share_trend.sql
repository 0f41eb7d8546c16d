-- Each partner's share of each province's value by month and flow, with its rank over all months.
WITH rows AS (
    SELECT * FROM chapter_summary WHERE date IS NOT NULL AND province IS NOT NULL AND province <> 'Canada (Total)'
),
monthly AS (
    SELECT date, trade_type, province, destination, destination_name, sum(value) AS value
    FROM rows GROUP BY ALL
),
shares AS (
    SELECT *, CAST(value AS DOUBLE) * 100.0
              / nullif(CAST(sum(value) OVER (PARTITION BY date, trade_type, province) AS DOUBLE), 0) AS share
    FROM monthly
),
ranks AS (
    SELECT trade_type, province, destination,
           rank() OVER (PARTITION BY trade_type, province ORDER BY sum(value) DESC NULLS LAST) AS partner_rank
    FROM rows GROUP BY trade_type, province, destination
)
SELECT s.date, s.trade_type, s.province, s.destination, s.destination_name, CAST(s.value AS DECIMAL(38, 2)) AS value,
       sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct_of_province_total,
       CAST(r.partner_rank AS INTEGER) AS partner_rank
FROM shares s
JOIN ranks r ON r.trade_type = s.trade_type AND r.province = s.province AND r.destination IS NOT DISTINCT FROM s.destination
WHERE s.value > 0
