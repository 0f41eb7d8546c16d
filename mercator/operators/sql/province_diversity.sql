-- Per named province: total value and distinct partner and chapter counts.
SELECT province,
       CAST(sum(value) AS DECIMAL(38, 2)) AS total_value,
       CAST(count(DISTINCT destination) AS BIGINT) AS num_countries,
       CAST(count(DISTINCT hs_chapter) AS BIGINT) AS num_chapters
FROM chapter_summary
WHERE province IS NOT NULL AND province <> 'Canada (Total)'
GROUP BY province
ORDER BY total_value DESC NULLS LAST
