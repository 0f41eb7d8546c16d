-- Records priced over ten times above or below the median of their flow, commodity and unit.
WITH priced AS (
    SELECT *, CAST(value AS DOUBLE) / quantity AS unit_value
    FROM trade_fact WHERE hs_code IS NOT NULL AND value > 0 AND quantity > 0 AND uom <> 'N/A'
),
compared AS (SELECT *, median(unit_value) OVER (PARTITION BY trade_type, hs_code, uom) AS median_unit_value FROM priced)
SELECT *, unit_value / median_unit_value AS ratio
FROM compared
WHERE unit_value / median_unit_value > 10 OR unit_value / median_unit_value < 0.1
