-- Category -> chapter subtotals over the twenty largest chapters.
WITH listed AS (
    SELECT hs_chapter, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL
    GROUP BY hs_chapter
    ORDER BY value DESC NULLS LAST, hs_chapter
    LIMIT 20
),
categories AS (
    SELECT lo, hi, regexp_replace(regexp_replace(category, '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g') AS category
    FROM category_ranges
),
rows AS (
    SELECT coalesce(c.category, 'Other') AS category, l.hs_chapter, l.value
    FROM listed l
    LEFT JOIN categories c
           ON CASE WHEN regexp_matches(l.hs_chapter, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(l.hs_chapter) AS INTEGER) END BETWEEN c.lo AND c.hi
),
tree AS (
    SELECT 'chapter' AS level, category, hs_chapter, value FROM rows
    UNION ALL
    SELECT 'category', category, NULL, CAST(sum(value) AS DECIMAL(38, 2)) FROM rows GROUP BY category
    UNION ALL
    SELECT 'total', NULL, NULL, CAST(sum(value) AS DECIMAL(38, 2)) FROM rows
)
SELECT level, category, hs_chapter, value,
       CAST(value AS DOUBLE) * 100.0 / nullif(CAST((SELECT sum(value) FROM rows) AS DOUBLE), 0) AS pct
FROM tree
