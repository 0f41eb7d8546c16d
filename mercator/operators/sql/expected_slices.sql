-- Every monthly file a complete data set holds for 2022-2025.
WITH flows AS (SELECT unnest(['raw', 'raw_imports']) AS flow),
years AS (SELECT unnest(range(2022, 2026)) AS year),
months AS (SELECT unnest(range(1, 13)) AS month),
chapters AS (SELECT DISTINCT hs AS hs_chapter FROM chapter_names WHERE hs IS NOT NULL),
provinces AS (SELECT DISTINCT CAST(id AS INTEGER) AS prov_id FROM province_names WHERE id IS NOT NULL UNION SELECT 0)
SELECT flow, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, hs_chapter, prov_id,
       flow || '/' || CAST(year AS VARCHAR) || '/' || hs_chapter || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '_' || CAST(prov_id AS VARCHAR) || '.json' AS file_path
FROM flows, years, months, chapters, provinces
