-- Monthly chapter summary (T1) over the trade fact view `trade_fact`.
WITH grouped AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS date,
           CAST(year AS SMALLINT) AS year,
           trade_type, province, destination, hs_chapter,
           CASE WHEN regexp_matches(chapter, '^[^-]+ - ') THEN substr(chapter, position(' - ' IN chapter) + 3) ELSE chapter END AS chapter_name,
           CAST(sum(value) AS DECIMAL(30, 2)) AS value,
           count(*) AS record_count
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL
    GROUP BY ALL
),
categories AS (
    SELECT lo, hi,
           regexp_replace(regexp_replace(category, '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g') AS category,
           category_color
    FROM category_ranges
)
SELECT g.date, g.year, g.trade_type, g.province, g.destination,
       CASE WHEN regexp_matches(g.destination, '^[^-]+ - ') THEN substr(g.destination, position(' - ' IN g.destination) + 3) ELSE g.destination END AS destination_name,
       CASE WHEN position(' - ' IN g.destination) > 0 THEN substr(g.destination, 1, position(' - ' IN g.destination) - 1) END AS destination_iso,
       g.hs_chapter, g.chapter_name,
       CASE WHEN s.hs_chapter IS NOT NULL THEN s.summary ELSE g.hs_chapter END AS chapter_summary,
       coalesce(c.category, 'Other') AS category,
       coalesce(c.category_color, '#CCCCCC') AS category_color,
       g.value, g.record_count
FROM grouped g
LEFT JOIN chapter_summaries s ON s.hs_chapter = g.hs_chapter
LEFT JOIN categories c
       ON CASE WHEN regexp_matches(g.hs_chapter, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(g.hs_chapter) AS INTEGER) END BETWEEN c.lo AND c.hi
