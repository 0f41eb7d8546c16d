-- Runs of consecutive missing months of each flow, chapter and province.
WITH missing AS (SELECT *, year * 12 + month AS n FROM missing_slices),
marked AS (
    SELECT *, n IS DISTINCT FROM lag(n) OVER of_slice + 1 AS first_of_run
    FROM missing WINDOW of_slice AS (PARTITION BY flow, hs_chapter, prov_id ORDER BY n)
),
runs AS (
    SELECT *, count(*) FILTER (first_of_run) OVER (PARTITION BY flow, hs_chapter, prov_id ORDER BY n) AS run FROM marked
)
SELECT flow, hs_chapter, prov_id, min(make_date(year, month, 1)) AS start_date, max(make_date(year, month, 1)) AS end_date,
       CAST(count(*) AS INTEGER) AS slices
FROM runs GROUP BY flow, hs_chapter, prov_id, run
