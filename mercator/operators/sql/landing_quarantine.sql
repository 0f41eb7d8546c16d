-- Rejected current .json landings with the reason.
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
    SELECT landing_id, file_path,
           CASE WHEN token IS NOT NULL AND prov_id IS NULL THEN 'bad_name'
                WHEN body IS NOT NULL AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END THEN 'unparseable'
           END AS reason
    FROM current_landing
)
SELECT landing_id, file_path, reason FROM verdicts WHERE reason IS NOT NULL
