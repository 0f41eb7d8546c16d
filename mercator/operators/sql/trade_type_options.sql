-- Distinct flows of the chapter summary.
SELECT DISTINCT trade_type FROM chapter_summary WHERE trade_type IS NOT NULL ORDER BY 1
