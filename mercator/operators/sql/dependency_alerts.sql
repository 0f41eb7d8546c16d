-- Province and partner pairs where the partner takes at least half of the province's value.
WITH pairs AS (
    SELECT province, destination, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    WHERE province IS NOT NULL AND province <> 'Canada (Total)'
    GROUP BY ALL
),
shares AS (
    SELECT *, CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER (PARTITION BY province) AS DOUBLE), 0) AS share
    FROM pairs
),
matrix AS (
    SELECT province, destination, sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct
    FROM shares WHERE value > 0
)
SELECT m.province, m.destination,
       coalesce(o.display_name,
                CASE WHEN position(' - ' IN m.destination) > 0 THEN substr(m.destination, position(' - ' IN m.destination) + 3) ELSE m.destination END)
         AS display_name,
       m.pct AS pct_of_province_total
FROM matrix m
LEFT JOIN partner_overrides o ON o.destination = m.destination
WHERE m.pct >= 50
ORDER BY pct_of_province_total DESC
