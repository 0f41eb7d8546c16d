-- Each named province's largest chapter, labelled code and name.
WITH pairs AS (
    SELECT province, hs_chapter, chapter_name, sum(value) AS value
    FROM chapter_summary
    WHERE province IS NOT NULL AND province <> 'Canada (Total)' AND hs_chapter IS NOT NULL
    GROUP BY ALL
)
SELECT province, hs_chapter || ' - ' || chapter_name AS top_chapter FROM pairs
QUALIFY row_number() OVER (PARTITION BY province ORDER BY value DESC NULLS LAST, hs_chapter, chapter_name NULLS LAST) = 1
