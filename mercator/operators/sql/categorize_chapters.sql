-- Category and colour of every chapter code of the fact.
WITH codes AS (SELECT DISTINCT hs_chapter FROM trade_fact WHERE hs_chapter IS NOT NULL),
categories AS (
    SELECT lo, hi, regexp_replace(regexp_replace(category, '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g') AS category, category_color
    FROM category_ranges
)
SELECT d.hs_chapter, coalesce(c.category, 'Other') AS category, coalesce(c.category_color, '#CCCCCC') AS category_color
FROM codes d
LEFT JOIN categories c
       ON CASE WHEN regexp_matches(d.hs_chapter, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(d.hs_chapter) AS INTEGER) END BETWEEN c.lo AND c.hi
