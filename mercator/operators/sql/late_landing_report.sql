-- Per trade month and flow: value landed more than three months after the month, and the longest delay.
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
    SELECT landing_id, landed_at, prov_id,
           CASE WHEN starts_with(file_path, 'raw_imports/') THEN 'Import' ELSE 'Export' END AS flow
    FROM current_landing
    WHERE (token IS NULL OR prov_id IS NOT NULL)
      AND (body IS NULL OR CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
),
rows AS (
    SELECT a.flow, a.landed_at,
           CASE WHEN regexp_matches(t.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
                THEN TRY_CAST(substr(t.date, 1, 10) AS DATE) END AS d,
           CASE WHEN regexp_matches(t.value, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t.value AS DECIMAL(20, 2)) END AS value
    FROM trade_lines t JOIN accepted a ON t.landing_id = a.landing_id
    WHERE NOT (a.prov_id IS NOT DISTINCT FROM 0 AND t.country_code IS NOT DISTINCT FROM '9')
),
delays AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS date, flow AS trade_type, value,
           (year(landed_at) * 12 + month(landed_at)) - (year(d) * 12 + month(d)) AS delay
    FROM rows WHERE d IS NOT NULL
),
grouped AS (
    SELECT date, trade_type, count(*) AS records, CAST(sum(value) AS DECIMAL(38, 2)) AS value,
           count(*) FILTER (WHERE delay > 3) AS late_records,
           CAST(sum(value) FILTER (WHERE delay > 3) AS DECIMAL(38, 2)) AS late_value,
           CAST(max(delay) AS INTEGER) AS max_delay_months
    FROM delays GROUP BY date, trade_type
),
shares AS (
    SELECT *, CAST(coalesce(late_value, 0) AS DOUBLE) * 100.0 / nullif(CAST(value AS DOUBLE), 0) AS s FROM grouped
)
SELECT date, trade_type, CAST(records AS BIGINT) AS records, value, CAST(late_records AS BIGINT) AS late_records,
       late_value, max_delay_months, sign(s) * floor(abs(s) * 100 + 0.5) / 100 AS late_share_pct
FROM shares
