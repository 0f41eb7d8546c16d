-- Top ten chapters of the chapter summary with their share of all chapters' value.
WITH groups AS (
    SELECT hs_chapter, chapter_name, chapter_summary, category, category_color,
           CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    WHERE hs_chapter IS NOT NULL
    GROUP BY ALL
),
total AS (SELECT sum(value) AS total FROM groups)
SELECT hs_chapter, chapter_name AS chapter, chapter_summary, category, category_color, value,
       sign(CAST(value AS DOUBLE) * 100.0 / nullif(CAST(total AS DOUBLE), 0))
         * floor(abs(CAST(value AS DOUBLE) * 100.0 / nullif(CAST(total AS DOUBLE), 0)) * 100 + 0.5) / 100 AS pct
FROM groups, total
ORDER BY value DESC NULLS LAST, hs_chapter ASC NULLS LAST, chapter_name ASC NULLS LAST
LIMIT 10
