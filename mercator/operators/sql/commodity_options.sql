-- First 1,000 distinct commodity code and description pairs.
SELECT DISTINCT hs_code, commodity FROM trade_fact WHERE hs_code IS NOT NULL ORDER BY hs_code, commodity NULLS LAST LIMIT 1000
