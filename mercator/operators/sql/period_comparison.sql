-- Ten largest partners of 2023 (period A) and 2024 (period B), for exports and imports.
WITH tagged AS (
    SELECT 'A' AS period, * FROM trade_fact WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    UNION ALL
    SELECT 'B', * FROM trade_fact WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
groups AS (
    SELECT period, trade_type, destination, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM tagged
    WHERE hs_chapter IS NOT NULL AND trade_type IN ('Export', 'Import')
    GROUP BY period, trade_type, destination
    QUALIFY row_number() OVER (PARTITION BY period, trade_type ORDER BY sum(value) DESC NULLS LAST, destination NULLS LAST) <= 10
)
SELECT g.period, g.trade_type, g.destination,
       coalesce(o.display_name,
                CASE WHEN position(' - ' IN g.destination) > 0 THEN substr(g.destination, position(' - ' IN g.destination) + 3) ELSE g.destination END)
         AS destination_name,
       g.value
FROM groups g LEFT JOIN partner_overrides o ON o.destination = g.destination
