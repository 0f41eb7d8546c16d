-- Accepted and rejected current .json landings, and the fact's row count.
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
verdicts AS (
    SELECT (token IS NULL OR prov_id IS NOT NULL)
           AND (body IS NULL OR CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END) AS ok
    FROM current_landing
)
SELECT CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS files_ok,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS files_failed,
       CAST((SELECT count(*) FROM trade_fact) AS BIGINT) AS records
FROM verdicts
