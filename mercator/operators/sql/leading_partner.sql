-- Each named province's largest partner by value.
WITH pairs AS (
    SELECT province, destination, destination_name, sum(value) AS value
    FROM chapter_summary
    WHERE province IS NOT NULL AND province <> 'Canada (Total)'
    GROUP BY ALL
)
SELECT province, destination, destination_name FROM pairs
QUALIFY row_number() OVER (PARTITION BY province ORDER BY value DESC NULLS LAST, destination NULLS LAST) = 1
