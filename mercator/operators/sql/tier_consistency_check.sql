-- Value and record totals of the fact, T1 and T2 per year and flow.
WITH f AS (
    SELECT year, trade_type, CAST(sum(value) AS DECIMAL(38, 2)) AS v, count(*) AS n
    FROM trade_fact WHERE hs_chapter IS NOT NULL GROUP BY ALL
),
t1 AS (
    SELECT CAST(year AS INTEGER) AS year, trade_type, CAST(sum(value) AS DECIMAL(38, 2)) AS v, sum(record_count) AS n
    FROM chapter_summary GROUP BY ALL
),
t2 AS (
    SELECT CAST(year AS INTEGER) AS year, trade_type, CAST(sum(value) AS DECIMAL(38, 2)) AS v, sum(record_count) AS n
    FROM heading_summary GROUP BY ALL
)
SELECT f.year, f.trade_type, f.v AS fact_value, t1.v AS t1_value, t2.v AS t2_value,
       CAST(f.n AS BIGINT) AS fact_records, CAST(coalesce(t1.n, 0) AS BIGINT) AS t1_records,
       CAST(coalesce(t2.n, 0) AS BIGINT) AS t2_records,
       (f.v IS NOT DISTINCT FROM t1.v AND f.v IS NOT DISTINCT FROM t2.v
        AND f.n = coalesce(t1.n, 0) AND f.n = coalesce(t2.n, 0)) AS consistent
FROM f
LEFT JOIN t1 ON t1.year IS NOT DISTINCT FROM f.year AND t1.trade_type IS NOT DISTINCT FROM f.trade_type
LEFT JOIN t2 ON t2.year IS NOT DISTINCT FROM f.year AND t2.trade_type IS NOT DISTINCT FROM f.trade_type
