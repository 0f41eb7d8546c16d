-- The twenty largest headings of every chapter with their share of the chapter.
WITH headings AS (
    SELECT hs_chapter, hs_heading,
           max(CASE WHEN regexp_matches(heading, '^[^-]+ - ') THEN substr(heading, position(' - ' IN heading) + 3) ELSE heading END) AS description,
           CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM trade_fact
    WHERE hs_chapter IS NOT NULL AND hs_heading IS NOT NULL
    GROUP BY hs_chapter, hs_heading
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hs_chapter ORDER BY value DESC NULLS LAST, hs_heading) AS rank,
           CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER (PARTITION BY hs_chapter) AS DOUBLE), 0) AS share
    FROM headings
)
SELECT hs_chapter, CAST(rank AS INTEGER) AS rank, hs_heading AS code, description, value,
       sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct_of_chapter
FROM ranked
WHERE rank <= 20
