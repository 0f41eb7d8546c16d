-- Chapter -> heading subtotals of the twenty largest headings of every chapter.
WITH headings AS (
    SELECT hs_chapter, hs_heading, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL AND hs_heading IS NOT NULL
    GROUP BY hs_chapter, hs_heading
    QUALIFY row_number() OVER (PARTITION BY hs_chapter ORDER BY sum(value) DESC NULLS LAST, hs_heading) <= 20
),
tree AS (
    SELECT 'heading' AS level, hs_chapter, hs_heading, value FROM headings
    UNION ALL
    SELECT 'chapter', hs_chapter, NULL, CAST(sum(value) AS DECIMAL(38, 2)) FROM headings GROUP BY hs_chapter
),
categories AS (
    SELECT lo, hi, regexp_replace(regexp_replace(category, '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g') AS category
    FROM category_ranges
)
SELECT t.level, coalesce(c.category, 'Other') AS category, t.hs_chapter, t.hs_heading, t.value,
       CAST(t.value AS DOUBLE) * 100.0
         / nullif(CAST(max(CASE WHEN t.level = 'chapter' THEN t.value END) OVER (PARTITION BY t.hs_chapter) AS DOUBLE), 0) AS pct
FROM tree t
LEFT JOIN categories c
       ON CASE WHEN regexp_matches(t.hs_chapter, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(t.hs_chapter) AS INTEGER) END BETWEEN c.lo AND c.hi
