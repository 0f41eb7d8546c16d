-- Twenty largest chapters by value with name, short name and category.
WITH groups AS (
    SELECT hs_chapter,
           max(CASE WHEN regexp_matches(chapter, '^[^-]+ - ') THEN substr(chapter, position(' - ' IN chapter) + 3) ELSE chapter END) AS description,
           CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL
    GROUP BY hs_chapter
    ORDER BY value DESC NULLS LAST, hs_chapter
    LIMIT 20
),
categories AS (
    SELECT lo, hi, regexp_replace(regexp_replace(category, '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g') AS category
    FROM category_ranges
)
SELECT g.hs_chapter AS code, g.description,
       CASE WHEN s.hs_chapter IS NOT NULL THEN s.summary ELSE g.hs_chapter END AS chapter_summary,
       coalesce(c.category, 'Other') AS category,
       g.value
FROM groups g
LEFT JOIN chapter_summaries s ON s.hs_chapter = g.hs_chapter
LEFT JOIN categories c
       ON CASE WHEN regexp_matches(g.hs_chapter, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(g.hs_chapter) AS INTEGER) END BETWEEN c.lo AND c.hi
ORDER BY g.value DESC NULLS LAST, code
