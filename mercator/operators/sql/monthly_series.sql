-- Value per month of fact rows with a chapter code, oldest first.
SELECT CAST(date_trunc('month', date) AS DATE) AS date, CAST(sum(value) AS DECIMAL(38, 2)) AS value
FROM trade_fact
WHERE hs_chapter IS NOT NULL AND date IS NOT NULL
GROUP BY 1
ORDER BY 1
