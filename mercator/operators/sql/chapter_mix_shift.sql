-- Change of each chapter's share of a named province's value between 2023 and 2024.
WITH sums AS (
    SELECT province, hs_chapter,
           sum(value) FILTER (WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') AS value_a,
           sum(value) FILTER (WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS value_b
    FROM chapter_summary
    WHERE province IS NOT NULL AND province <> 'Canada (Total)' AND hs_chapter IS NOT NULL
    GROUP BY province, hs_chapter
),
kept AS (SELECT * FROM sums WHERE value_a IS NOT NULL OR value_b IS NOT NULL),
shares AS (
    SELECT *,
           CAST(coalesce(value_a, 0) AS DOUBLE) * 100.0 / nullif(CAST(sum(value_a) OVER (PARTITION BY province) AS DOUBLE), 0) AS sa,
           CAST(coalesce(value_b, 0) AS DOUBLE) * 100.0 / nullif(CAST(sum(value_b) OVER (PARTITION BY province) AS DOUBLE), 0) AS sb
    FROM kept
)
SELECT province, hs_chapter, CAST(value_a AS DECIMAL(38, 2)) AS value_a, CAST(value_b AS DECIMAL(38, 2)) AS value_b,
       sign(sa) * floor(abs(sa) * 100 + 0.5) / 100 AS share_a_pct,
       sign(sb) * floor(abs(sb) * 100 + 0.5) / 100 AS share_b_pct,
       sign(sb - sa) * floor(abs(sb - sa) * 100 + 0.5) / 100 AS change_pp
FROM shares
