-- Each of the twenty largest chapters' share of the listed chapters' value.
WITH listed AS (
    SELECT hs_chapter AS code, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL
    GROUP BY hs_chapter
    ORDER BY value DESC NULLS LAST, hs_chapter
    LIMIT 20
)
SELECT code, value, CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER () AS DOUBLE), 0) AS percentage
FROM listed
