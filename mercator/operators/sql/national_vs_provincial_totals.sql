-- National-file totals against provincial totals, United States excluded.
SELECT date, trade_type, hs_chapter,
       CAST(sum(value) FILTER (WHERE province = 'Canada (Total)') AS DECIMAL(38, 2)) AS national_value,
       CAST(sum(value) FILTER (WHERE province <> 'Canada (Total)') AS DECIMAL(38, 2)) AS provincial_value,
       CAST(sum(value) FILTER (WHERE province = 'Canada (Total)') - sum(value) FILTER (WHERE province <> 'Canada (Total)') AS DECIMAL(38, 2)) AS difference
FROM trade_fact
WHERE date IS NOT NULL AND trade_type IS NOT NULL AND hs_chapter IS NOT NULL
  AND destination IS NOT NULL AND NOT starts_with(destination, 'USA - ')
GROUP BY date, trade_type, hs_chapter
HAVING count(*) FILTER (WHERE province IS NOT NULL) > 0
