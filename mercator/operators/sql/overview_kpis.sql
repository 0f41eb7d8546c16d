-- Total value, record count and mean monthly value of fact rows with a chapter code.
WITH monthly AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(value) AS v, count(*) AS n
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL
    GROUP BY 1
)
SELECT CAST(coalesce(sum(v), 0) AS DECIMAL(38, 2)) AS total_value,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records,
       coalesce(CAST(avg(v) FILTER (WHERE month IS NOT NULL) AS DOUBLE), 0.0) AS avg_monthly
FROM monthly
