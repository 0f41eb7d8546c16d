-- Named provinces ranked by value (13 largest).
SELECT province, CAST(sum(value) AS DECIMAL(38, 2)) AS value
FROM trade_fact
WHERE hs_chapter IS NOT NULL AND province IS NOT NULL AND province <> 'Canada (Total)'
GROUP BY province
ORDER BY value DESC NULLS LAST, province
LIMIT 13
