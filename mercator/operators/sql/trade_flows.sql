-- The 200 largest positive province -> partner -> chapter paths.
SELECT province, destination, destination_name, hs_chapter, chapter_name, chapter_summary, category, category_color,
       CAST(sum(value) AS DECIMAL(38, 2)) AS value
FROM chapter_summary
WHERE province IS NOT NULL AND province <> 'Canada (Total)'
GROUP BY ALL
HAVING sum(value) > 0
ORDER BY value DESC, province, destination, hs_chapter, chapter_name
LIMIT 200
