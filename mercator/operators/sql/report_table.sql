-- The market concentration result with formatted money and share text.
WITH groups AS (
    SELECT destination, destination_name, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    GROUP BY ALL
),
shares AS (
    SELECT destination, destination_name, value,
           CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER () AS DOUBLE), 0) AS share
    FROM groups
),
top AS (
    SELECT destination_name, CAST(value AS DOUBLE) AS v, sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct
    FROM shares
    ORDER BY value DESC NULLS LAST, destination NULLS LAST, destination_name NULLS LAST
    LIMIT 10
)
SELECT destination_name AS label,
       CASE WHEN v IS NULL THEN NULL
            WHEN v >= 1e12 THEN '$' || regexp_replace(regexp_replace(format('{:,.2f}', v / 1e12), '(\.[0-9]*?)0+$', '\1'), '\.$', '') || 'T CAD'
            WHEN v >= 1e9 THEN '$' || regexp_replace(regexp_replace(format('{:,.2f}', v / 1e9), '(\.[0-9]*?)0+$', '\1'), '\.$', '') || 'B CAD'
            WHEN v >= 1e6 THEN '$' || regexp_replace(regexp_replace(format('{:,.1f}', v / 1e6), '(\.[0-9]*?)0+$', '\1'), '\.$', '') || 'M CAD'
            ELSE '$' || format('{:,.0f}', v) || ' CAD' END AS value_text,
       CASE WHEN pct IS NOT NULL THEN format('{:.1f}', pct) || '%' END AS share_text
FROM top
