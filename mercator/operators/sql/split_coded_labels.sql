-- Distinct partner and chapter labels split into code and name.
WITH labels AS (
    SELECT DISTINCT 'destination' AS kind, destination AS label FROM trade_fact WHERE destination IS NOT NULL
    UNION
    SELECT DISTINCT 'chapter', chapter FROM trade_fact WHERE chapter IS NOT NULL
)
SELECT kind, label,
       CASE WHEN position(' - ' IN label) > 0 THEN substr(label, 1, position(' - ' IN label) - 1) END AS code,
       CASE WHEN regexp_matches(label, '^[^-]+ - ') THEN substr(label, position(' - ' IN label) + 3) ELSE label END AS name
FROM labels
