-- Year-over-year change of every named province and partner pair.
WITH yearly AS (
    SELECT province, destination, CAST(year AS INTEGER) AS year, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    WHERE province IS NOT NULL AND province <> 'Canada (Total)' AND year IS NOT NULL
    GROUP BY ALL
),
lagged AS (
    SELECT *, lag(year) OVER (PARTITION BY province, destination ORDER BY year) AS previous_year,
              lag(value) OVER (PARTITION BY province, destination ORDER BY year) AS previous_value
    FROM yearly
),
changes AS (
    SELECT *, CAST(value - previous_value AS DOUBLE) * 100.0 / nullif(abs(CAST(previous_value AS DOUBLE)), 0) AS change
    FROM lagged
)
SELECT province, destination, year, value, previous_year, previous_value,
       sign(change) * floor(abs(change) * 100 + 0.5) / 100 AS change_pct
FROM changes
