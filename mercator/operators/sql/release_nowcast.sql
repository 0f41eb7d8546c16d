-- Published totals and what they should grow to, from the totals as known at every month's end.
WITH landings AS (
    SELECT landing_id, file_path, landed_at, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month
    FROM landed_files WHERE file_path LIKE '%.json'
),
last_month AS (SELECT CAST(date_trunc('month', max(landed_at)) AS DATE) AS last_month FROM landed_files),
months AS (
    SELECT CAST(unnest(generate_series(DATE '2000-01-01', last_month, INTERVAL 1 MONTH)) AS DATE) AS as_of FROM last_month
),
known AS (
    SELECT m.as_of, l.landing_id
    FROM months m JOIN landings l ON l.landed_month <= m.as_of
    QUALIFY row_number() OVER (PARTITION BY m.as_of, l.file_path ORDER BY l.landed_at DESC, l.landing_id DESC) = 1
),
sums AS (
    SELECT landing_id, CAST(date_trunc('month', date) AS DATE) AS date, trade_type, sum(value) AS value
    FROM landing_rows WHERE date IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT s.date, s.trade_type, date_diff('month', s.date, k.as_of) AS age, sum(s.value) AS value
    FROM known k JOIN sums s USING (landing_id)
    WHERE k.as_of >= s.date
    GROUP BY ALL HAVING sum(s.value) IS NOT NULL
),
growth AS (
    SELECT a.trade_type, a.age,
           CASE WHEN sum(a.value) > 0 AND sum(b.value) > 0 THEN CAST(sum(b.value) AS DOUBLE) / CAST(sum(a.value) AS DOUBLE) ELSE 1 END AS growth
    FROM totals a JOIN totals b ON b.date = a.date AND b.trade_type = a.trade_type AND b.age = a.age + 1
    GROUP BY ALL
),
expected AS (
    SELECT t.date, t.trade_type, t.value, CAST(t.value AS DOUBLE) * coalesce(product(g.growth), 1) AS expected_value
    FROM totals t CROSS JOIN last_month
    LEFT JOIN growth g ON g.trade_type = t.trade_type AND g.age >= t.age
    WHERE t.age = date_diff('month', t.date, last_month)
    GROUP BY t.date, t.trade_type, t.value
)
SELECT date, trade_type, CAST(value AS DECIMAL(38, 2)) AS published_value, expected_value,
       CAST(value AS DOUBLE) / nullif(expected_value, 0) AS completeness
FROM expected
