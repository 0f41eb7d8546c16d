-- Distinct named provinces of the chapter summary.
SELECT DISTINCT province FROM chapter_summary WHERE province IS NOT NULL AND province <> 'Canada (Total)' ORDER BY 1
