-- One raw partner label (the greatest) per display name.
WITH labels AS (SELECT DISTINCT destination FROM chapter_summary WHERE destination IS NOT NULL)
SELECT coalesce(o.display_name,
                CASE WHEN position(' - ' IN l.destination) > 0 THEN substr(l.destination, position(' - ' IN l.destination) + 3) ELSE l.destination END)
         AS display_name,
       max(l.destination) AS destination
FROM labels l LEFT JOIN partner_overrides o ON o.destination = l.destination
GROUP BY 1
ORDER BY 1
