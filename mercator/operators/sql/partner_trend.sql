-- Monthly value of each of the ten largest partners.
WITH rows AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS date, destination, value
    FROM trade_fact WHERE hs_chapter IS NOT NULL
),
top AS (
    SELECT destination FROM rows GROUP BY destination
    ORDER BY sum(value) DESC NULLS LAST, destination NULLS LAST LIMIT 10
),
series AS (
    SELECT r.destination, r.date, CAST(sum(r.value) AS DECIMAL(38, 2)) AS value
    FROM rows r
    WHERE r.date IS NOT NULL AND EXISTS (SELECT 1 FROM top t WHERE t.destination IS NOT DISTINCT FROM r.destination)
    GROUP BY r.destination, r.date
)
SELECT s.destination,
       coalesce(o.display_name,
                CASE WHEN position(' - ' IN s.destination) > 0 THEN substr(s.destination, position(' - ' IN s.destination) + 3) ELSE s.destination END)
         AS destination_name,
       s.date, s.value
FROM series s LEFT JOIN partner_overrides o ON o.destination = s.destination
