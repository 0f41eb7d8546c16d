-- With no province or partner chosen: the ten largest partners by value.
WITH groups AS (
    SELECT destination, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL
    GROUP BY destination
    ORDER BY value DESC NULLS LAST, destination ASC NULLS LAST
    LIMIT 10
)
SELECT 'destination' AS dimension,
       coalesce(o.display_name,
                CASE WHEN position(' - ' IN g.destination) > 0 THEN substr(g.destination, position(' - ' IN g.destination) + 3) ELSE g.destination END)
         AS label,
       g.value
FROM groups g LEFT JOIN partner_overrides o ON o.destination = g.destination
