-- Top ten partners of the chapter summary with their share of all partners' value.
WITH groups AS (
    SELECT destination, destination_name, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    GROUP BY ALL
),
total AS (SELECT sum(value) AS total FROM groups)
SELECT destination, destination_name, value,
       sign(CAST(value AS DOUBLE) * 100.0 / nullif(CAST(total AS DOUBLE), 0))
         * floor(abs(CAST(value AS DOUBLE) * 100.0 / nullif(CAST(total AS DOUBLE), 0)) * 100 + 0.5) / 100 AS pct
FROM groups, total
ORDER BY value DESC NULLS LAST, destination ASC NULLS LAST
LIMIT 10
