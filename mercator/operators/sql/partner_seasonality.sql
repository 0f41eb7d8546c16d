-- Each partner's average share of its yearly value by calendar month.
WITH monthly AS (
    SELECT destination, CAST(year AS INTEGER) AS year, month(date) AS month, sum(value) AS value
    FROM chapter_summary
    WHERE date IS NOT NULL
    GROUP BY destination, CAST(year AS INTEGER), month(date)
),
shares AS (
    SELECT destination, year, month,
           CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER (PARTITION BY destination, year) AS DOUBLE), 0) AS share
    FROM monthly
),
active AS (
    SELECT destination, count(DISTINCT year) AS years FROM shares WHERE share IS NOT NULL GROUP BY destination
),
means AS (
    SELECT s.destination, s.month, sum(s.share) / any_value(a.years) AS m, any_value(a.years) AS years
    FROM shares s JOIN active a ON s.destination IS NOT DISTINCT FROM a.destination
    WHERE s.share IS NOT NULL
    GROUP BY s.destination, s.month
)
SELECT destination, CAST(month AS INTEGER) AS month, sign(m) * floor(abs(m) * 100 + 0.5) / 100 AS avg_share_pct,
       CAST(years AS BIGINT) AS years
FROM means
