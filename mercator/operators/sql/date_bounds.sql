-- First and last month and year of the chapter summary.
SELECT min(date) AS min_date, max(date) AS max_date,
       CAST(min(year) AS INTEGER) AS min_year, CAST(max(year) AS INTEGER) AS max_year
FROM chapter_summary
