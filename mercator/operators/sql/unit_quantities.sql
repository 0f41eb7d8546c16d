-- Quantity, value and record totals per commodity code and unit, with unit names
-- (a repeated unit code takes its last row in table order).
WITH ordered AS (
    SELECT id, en, fr, row_number() OVER () AS pos FROM unit_codes
),
units AS (
    SELECT id, en, fr FROM ordered
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1
),
groups AS (
    SELECT hs_code, uom, sum(quantity) AS quantity, CAST(sum(value) AS DECIMAL(38, 2)) AS value, count(*) AS records
    FROM trade_fact
    WHERE hs_code IS NOT NULL
    GROUP BY hs_code, uom
)
SELECT g.hs_code, g.uom, u.en AS unit_en, u.fr AS unit_fr, g.quantity, g.value, CAST(g.records AS BIGINT) AS records
FROM groups g LEFT JOIN units u ON u.id = g.uom
