-- The rows that each landing gives the trade fact while it is current, with its landing id.
WITH named AS (
    SELECT landing_id, file_path, landed_at, body,
           string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '[.]json$', ''), '_')[2] AS token
    FROM landed_files
    WHERE file_path LIKE '%.json'
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(token, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(token) AS INTEGER) END AS prov_id
    FROM named
),
accepted AS (
    SELECT landing_id, prov_id,
           CASE WHEN starts_with(file_path, 'raw_imports/') THEN 'Import' ELSE 'Export' END AS flow
    FROM parsed
    WHERE (token IS NULL OR prov_id IS NOT NULL)
      AND (body IS NULL OR CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
),
records AS (
    SELECT t.*, a.prov_id, a.flow,
           CASE WHEN regexp_matches(t.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
                THEN TRY_CAST(substr(t.date, 1, 10) AS DATE) END AS d
    FROM trade_lines t
    JOIN accepted a ON t.landing_id = a.landing_id
)
SELECT landing_id, d AS date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       flow AS trade_type,
       province,
       CASE WHEN regexp_matches(province_code, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(province_code) AS INTEGER) END AS province_code,
       destination,
       destination_iso,
       destination_state,
       hs_code,
       substr(hs_code, 1, 2) AS hs_chapter,
       substr(hs_code, 1, 4) AS hs_heading,
       chapter,
       heading,
       commodity,
       CASE WHEN regexp_matches(value, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(value AS DECIMAL(20, 2)) END AS value,
       CASE WHEN regexp_matches(quantity, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(quantity AS DOUBLE) END AS quantity,
       uom
FROM records
WHERE NOT (prov_id IS NOT DISTINCT FROM 0 AND country_code IS NOT DISTINCT FROM '9')
