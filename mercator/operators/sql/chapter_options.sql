-- Distinct chapter code and name pairs of the chapter summary.
SELECT DISTINCT hs_chapter, chapter_name FROM chapter_summary WHERE hs_chapter IS NOT NULL ORDER BY 1, 2
