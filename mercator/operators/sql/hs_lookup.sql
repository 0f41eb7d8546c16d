-- Chapters, headings and commodities stacked with parent codes.
SELECT 'chapter' AS hs_level, hs AS hs_code, hs AS hs_chapter, CAST(NULL AS VARCHAR) AS hs_heading, en AS description, CAST(NULL AS VARCHAR) AS uom
FROM chapter_names
UNION ALL
SELECT 'heading', hs_heading, substr(hs_heading, 1, 2), hs_heading, en, NULL FROM heading_names
UNION ALL
SELECT 'commodity', hs_code, substr(hs_code, 1, 2), substr(hs_code, 1, 4), coalesce(en, hs_code), uom FROM commodity_names
