-- Distinct heading code and name pairs of the heading summary.
SELECT DISTINCT hs_heading, heading_name FROM heading_summary WHERE hs_heading IS NOT NULL ORDER BY 1, 2
