-- Display name of every partner label of the fact.
WITH labels AS (SELECT DISTINCT destination FROM trade_fact WHERE destination IS NOT NULL)
SELECT l.destination,
       coalesce(o.display_name,
                CASE WHEN position(' - ' IN l.destination) > 0 THEN substr(l.destination, position(' - ' IN l.destination) + 3) ELSE l.destination END)
         AS display_name
FROM labels l LEFT JOIN partner_overrides o ON o.destination = l.destination
