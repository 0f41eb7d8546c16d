-- Short name of every chapter code of the fact.
WITH codes AS (SELECT DISTINCT hs_chapter FROM trade_fact WHERE hs_chapter IS NOT NULL)
SELECT c.hs_chapter, CASE WHEN s.hs_chapter IS NOT NULL THEN s.summary ELSE c.hs_chapter END AS chapter_summary
FROM codes c LEFT JOIN chapter_summaries s ON s.hs_chapter = c.hs_chapter
