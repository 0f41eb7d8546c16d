-- Records set aside by the cleaning whose date, value or code can be told from path, text or product names.
WITH current_landing AS (
    SELECT landing_id, file_path FROM landed_files WHERE file_path LIKE '%.json'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, landing_id DESC) = 1
),
lines AS (
    SELECT t.landing_id, t.line_no, c.file_path, t.value AS value_text, trim(t.heading, ' ') AS heading, trim(t.commodity, ' ') AS commodity,
           regexp_replace(trim(t.hs_code, ' '), '\A([0-9]{7})\z', '0\1') AS hs_code,
           CASE WHEN regexp_matches(t.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?$')
                THEN TRY_CAST(substr(t.date, 1, 10) AS DATE) END AS date,
           CASE WHEN regexp_matches(t.value, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(t.value AS DECIMAL(20, 2)) END AS value
    FROM trade_lines t JOIN current_landing c USING (landing_id)
    WHERE t.landing_id IN (SELECT landing_id FROM landing_rows)
      AND NOT (regexp_matches(c.file_path, '_0+[.]json$') AND t.country_code IS NOT DISTINCT FROM '9')
),
faults AS (
    SELECT *, date IS NULL AS no_date, value IS NULL AS no_value,
           NOT coalesce(regexp_full_match(hs_code, '[0-9]{8}'), false) AS no_code
    FROM lines
),
found AS (
    SELECT f.*,
           CASE WHEN regexp_matches(file_path, '^(raw|raw_imports)/[0-9]{4}/[0-9]{2}/(0[1-9]|1[0-2])_')
                THEN make_date(CAST(split_part(file_path, '/', 2) AS INT), CAST(substr(split_part(file_path, '/', 4), 1, 2) AS INT), 1) END AS path_date,
           CASE WHEN regexp_matches(value_text, '^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?$')
                THEN TRY_CAST(replace(value_text, ',', '') AS DECIMAL(20, 2)) END AS grouped_value,
           (SELECT CASE WHEN count(DISTINCT n.hs_code) = 1 THEN min(n.hs_code) END FROM commodity_names n
            WHERE regexp_full_match(n.hs_code, '[0-9]{8}') AND substr(n.hs_code, 1, 4) = substr(f.heading, 1, 4)
              AND trim(n.en, ' ') = f.commodity) AS named_code
    FROM faults f WHERE no_date OR no_value OR no_code
)
SELECT landing_id, line_no,
       CASE WHEN no_date THEN path_date ELSE date END AS date,
       CASE WHEN no_value THEN grouped_value ELSE value END AS value,
       CASE WHEN no_code THEN named_code ELSE hs_code END AS hs_code,
       concat_ws(',', CASE WHEN no_date THEN 'date' END, CASE WHEN no_value THEN 'value' END, CASE WHEN no_code THEN 'hs_code' END) AS repairs
FROM found
WHERE (NOT no_date OR path_date IS NOT NULL) AND (NOT no_value OR grouped_value IS NOT NULL) AND (NOT no_code OR named_code IS NOT NULL)
