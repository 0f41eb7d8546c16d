-- Ten largest partners of every year and flow.
WITH groups AS (
    SELECT year, trade_type, destination, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL AND year IS NOT NULL AND trade_type IS NOT NULL
    GROUP BY year, trade_type, destination
    QUALIFY row_number() OVER (PARTITION BY year, trade_type ORDER BY sum(value) DESC NULLS LAST, destination NULLS LAST) <= 10
)
SELECT g.year, g.trade_type, g.destination,
       coalesce(o.display_name,
                CASE WHEN position(' - ' IN g.destination) > 0 THEN substr(g.destination, position(' - ' IN g.destination) + 3) ELSE g.destination END)
         AS destination_name,
       g.value
FROM groups g LEFT JOIN partner_overrides o ON o.destination = g.destination
