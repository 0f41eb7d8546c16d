-- Province diversity with each province's leading partner and chapter.
WITH rows AS (
    SELECT * FROM chapter_summary WHERE province IS NOT NULL AND province <> 'Canada (Total)'
),
diversity AS (
    SELECT province, CAST(sum(value) AS DECIMAL(38, 2)) AS total_value,
           CAST(count(DISTINCT destination) AS BIGINT) AS num_countries,
           CAST(count(DISTINCT hs_chapter) AS BIGINT) AS num_chapters
    FROM rows GROUP BY province
),
partners AS (
    SELECT province, destination, destination_name FROM (
        SELECT province, destination, destination_name, sum(value) AS value FROM rows GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY value DESC NULLS LAST, destination NULLS LAST) = 1
),
chapters AS (
    SELECT province, hs_chapter || ' - ' || chapter_name AS top_chapter FROM (
        SELECT province, hs_chapter, chapter_name, sum(value) AS value FROM rows WHERE hs_chapter IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY value DESC NULLS LAST, hs_chapter, chapter_name NULLS LAST) = 1
)
SELECT d.province, d.total_value, d.num_countries, d.num_chapters,
       p.destination AS top_destination, p.destination_name AS top_destination_name, c.top_chapter
FROM diversity d
LEFT JOIN partners p ON p.province = d.province
LEFT JOIN chapters c ON c.province = d.province
ORDER BY d.total_value DESC NULLS LAST
