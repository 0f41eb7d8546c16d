-- Each partner's rank by value per flow and year, and the change from its previous year.
WITH yearly AS (
    SELECT trade_type, CAST(year AS INTEGER) AS year, destination, CAST(sum(value) AS DECIMAL(38, 2)) AS value
    FROM chapter_summary
    WHERE year IS NOT NULL AND trade_type IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY trade_type, year ORDER BY value DESC NULLS LAST, destination NULLS LAST) AS INTEGER) AS rank
    FROM yearly
),
history AS (
    SELECT *, lag(year) OVER (PARTITION BY trade_type, destination ORDER BY year) AS previous_year,
              lag(rank) OVER (PARTITION BY trade_type, destination ORDER BY year) AS previous_rank
    FROM ranked
)
SELECT trade_type, year, destination, value, rank, previous_year, previous_rank, previous_rank - rank AS rank_change
FROM history
