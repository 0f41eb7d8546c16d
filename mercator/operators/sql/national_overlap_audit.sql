-- United States rows of national files that the ingest drops, per year and flow.
WITH named AS (
    SELECT landing_id, file_path, landed_at, body,
           string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '[.]json$', ''), '_')[2] AS token
    FROM landed_files
    WHERE file_path LIKE '%.json'
),
current_landing AS (
    SELECT *,
           CASE WHEN regexp_matches(token, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(token) AS INTEGER) END AS prov_id
    FROM named
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, landing_id DESC) = 1
),
accepted AS (
    SELECT landing_id, prov_id,
           CASE WHEN starts_with(file_path, 'raw_imports/') THEN 'Import' ELSE 'Export' END AS flow
    FROM current_landing
    WHERE (token IS NULL OR prov_id IS NOT NULL)
      AND (body IS NULL OR CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
),
dropped AS (
    SELECT a.flow,
           CASE WHEN regexp_matches(t.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
                THEN TRY_CAST(substr(t.date, 1, 10) AS DATE) END AS d,
           CASE WHEN regexp_matches(t.value, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t.value AS DECIMAL(20, 2)) END AS value
    FROM trade_lines t JOIN accepted a ON t.landing_id = a.landing_id
    WHERE a.prov_id = 0 AND t.country_code = '9'
)
SELECT CAST(year(d) AS INTEGER) AS year, flow AS trade_type,
       CAST(count(*) AS BIGINT) AS dropped_records, CAST(sum(value) AS DECIMAL(38, 2)) AS dropped_value
FROM dropped
GROUP BY 1, 2
