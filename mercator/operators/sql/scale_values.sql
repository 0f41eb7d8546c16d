-- The ten largest partners' values in one display unit chosen from the grand total.
WITH groups AS (
    SELECT destination, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL
    GROUP BY destination
    ORDER BY value DESC NULLS LAST, destination ASC NULLS LAST
    LIMIT 10
),
total AS (
    SELECT CAST(coalesce(sum(value), 0) AS DOUBLE) AS g FROM trade_fact WHERE hs_chapter IS NOT NULL
),
unit AS (
    SELECT CASE WHEN g >= 1e12 THEN 'T' WHEN g >= 1e9 THEN 'B' WHEN g >= 1e6 THEN 'M' WHEN g >= 1e3 THEN 'k' ELSE '' END AS suffix,
           CASE WHEN g >= 1e12 THEN 1e12 WHEN g >= 1e9 THEN 1e9 WHEN g >= 1e6 THEN 1e6 WHEN g >= 1e3 THEN 1e3 ELSE 1.0 END AS divisor
    FROM total
)
SELECT destination, value, CAST(value AS DOUBLE) / divisor AS scaled_value, suffix AS unit_suffix
FROM groups, unit
