-- Monthly price index per commodity and per chapter, 100 being the average price over all months.
WITH priced AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS date, trade_type, hs_chapter, hs_code, uom, value, quantity
    FROM trade_fact
    WHERE date IS NOT NULL AND hs_code IS NOT NULL AND value > 0 AND quantity > 0 AND uom <> 'N/A'
),
base AS (
    SELECT trade_type, hs_code, CAST(sum(value) AS DOUBLE) / sum(quantity) AS price
    FROM priced GROUP BY ALL HAVING count(DISTINCT uom) = 1
),
rows AS (SELECT p.*, b.price FROM priced p JOIN base b USING (trade_type, hs_code))
SELECT 'commodity' AS level, date, trade_type, hs_chapter, hs_code, uom, CAST(sum(value) AS DECIMAL(38, 2)) AS value,
       sum(quantity) AS quantity, CAST(sum(value) AS DOUBLE) / sum(quantity) AS unit_value,
       100 * CAST(sum(value) AS DOUBLE) / sum(quantity * price) AS price_index
FROM rows GROUP BY date, trade_type, hs_chapter, hs_code, uom
UNION ALL
SELECT 'chapter', date, trade_type, hs_chapter, NULL, NULL, CAST(sum(value) AS DECIMAL(38, 2)), NULL, NULL,
       100 * CAST(sum(value) AS DOUBLE) / sum(quantity * price)
FROM rows GROUP BY date, trade_type, hs_chapter
