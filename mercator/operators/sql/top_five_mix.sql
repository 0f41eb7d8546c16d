-- The five largest partners' shares and their shares among the five.
WITH groups AS (
    SELECT destination, destination_name, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary GROUP BY ALL
),
shares AS (
    SELECT destination, destination_name, value,
           CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER () AS DOUBLE), 0) AS share
    FROM groups
),
five AS (
    SELECT destination_name AS label, value, sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct
    FROM shares
    ORDER BY value DESC NULLS LAST, destination NULLS LAST, destination_name NULLS LAST
    LIMIT 5
)
SELECT label, value, pct, pct * 100.0 / nullif(sum(pct) OVER (), 0) AS slice_pct FROM five
