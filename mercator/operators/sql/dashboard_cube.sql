-- Total, records and average month for every filter on year, flow, province, partner and chapter.
WITH months AS (
    SELECT CASE WHEN grouping(year) = 0 THEN year END AS year,
           CASE WHEN grouping(trade_type) = 0 THEN trade_type ELSE 'All' END AS trade_type,
           CASE WHEN grouping(province) = 0 THEN province ELSE 'All' END AS province,
           CASE WHEN grouping(destination) = 0 THEN destination ELSE 'All' END AS destination,
           CASE WHEN grouping(hs_chapter) = 0 THEN hs_chapter ELSE 'All' END AS hs_chapter,
           month_start, sum(value) AS value, count(*) AS records
    FROM (SELECT *, date_trunc('month', date) AS month_start FROM trade_fact WHERE hs_chapter IS NOT NULL)
    GROUP BY month_start, CUBE (year, trade_type, province, destination, hs_chapter)
    HAVING (grouping(year) = 1 OR year IS NOT NULL)
       AND (grouping(trade_type) = 1 OR trade_type <> 'All')
       AND (grouping(province) = 1 OR province <> 'All')
       AND (grouping(destination) = 1 OR destination <> 'All')
       AND (grouping(hs_chapter) = 1 OR hs_chapter <> 'All')
)
SELECT year, trade_type, province, destination, hs_chapter,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38, 2)) AS total_value,
       CAST(sum(records) AS BIGINT) AS total_records,
       coalesce(avg(CAST(value AS DOUBLE)) FILTER (WHERE month_start IS NOT NULL), 0) AS avg_monthly
FROM months
GROUP BY ALL
