-- The monthly product table as printable text.
WITH sums AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS date, trade_type, hs_code, hs_heading,
           max(CASE WHEN regexp_matches(heading, '^[^-]+ - ') THEN substr(heading, position(' - ' IN heading) + 3) ELSE heading END) AS h,
           max(commodity) AS c, sum(value) AS value
    FROM trade_fact WHERE date IS NOT NULL AND hs_code IS NOT NULL GROUP BY 1, 2, 3, 4
),
shares AS (
    SELECT *, CAST(value AS DOUBLE) * 100 / nullif(CAST(sum(value) OVER (PARTITION BY date, trade_type) AS DOUBLE), 0) AS pct
    FROM sums
),
rounded AS (SELECT *, sign(pct) * floor(abs(pct) * 10 + 0.5 + 1e-9) / 10 + 0.0 AS tenths FROM shares)
SELECT date, trade_type, hs_code, strftime(date, '%b %Y') AS month_label,
       hs_heading || coalesce(' - ' || CASE WHEN length(h) > 40 THEN substr(h, 1, 40) || '...' ELSE h END, '') AS heading_label,
       hs_code || coalesce(' - ' || CASE WHEN length(c) > 30 THEN substr(c, 1, 30) || '...' ELSE c END, '') AS commodity_label,
       CAST(value AS DECIMAL(38, 2)) AS value,
       '$' || format('{:,.2f}', CAST(value AS DOUBLE)) AS value_text,
       CASE WHEN tenths = 0 THEN '0.0%' ELSE printf('%.1f', tenths) || '%' END AS share_text
FROM rounded
