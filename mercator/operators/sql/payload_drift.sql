-- Kinds of values in each raw field per month of landing, and whether the months beside hold them too.
WITH fields AS (
    UNPIVOT (
        SELECT date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS landed_month, coalesce(t.date, chr(1)) AS date,
               coalesce(value, chr(1)) AS value, coalesce(quantity, chr(1)) AS quantity, coalesce(province, chr(1)) AS province,
               coalesce(province_code, chr(1)) AS province_code, coalesce(destination, chr(1)) AS destination,
               coalesce(destination_iso, chr(1)) AS destination_iso, coalesce(destination_state, chr(1)) AS destination_state,
               coalesce(country_code, chr(1)) AS country_code, coalesce(hs_code, chr(1)) AS hs_code, coalesce(chapter, chr(1)) AS chapter,
               coalesce(heading, chr(1)) AS heading, coalesce(commodity, chr(1)) AS commodity, coalesce(uom, chr(1)) AS uom,
               coalesce(trade_type, chr(1)) AS trade_type
        FROM trade_lines t JOIN landed_files USING (landing_id)
    ) ON COLUMNS(* EXCLUDE landed_month) INTO NAME field VALUE text
),
kinds AS (
    SELECT landed_month, field,
           CASE WHEN text = chr(1) THEN 'absent' WHEN text = '' THEN 'empty'
                WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
                WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'number'
                WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
                WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ].+', 's') THEN 'timestamp'
                ELSE 'text' END AS kind
    FROM fields
),
counted AS (SELECT landed_month, field, kind, count(*) AS record_count FROM kinds GROUP BY ALL),
months AS (SELECT landed_month, row_number() OVER (ORDER BY landed_month) AS n FROM (SELECT DISTINCT landed_month FROM counted))
SELECT c.landed_month, c.field, c.kind, c.record_count,
       c.record_count / sum(c.record_count) OVER (PARTITION BY c.landed_month, c.field) AS share,
       CASE WHEN m.n > 1 THEN NOT EXISTS (
           FROM counted o JOIN months p USING (landed_month) WHERE p.n = m.n - 1 AND o.field = c.field AND o.kind = c.kind) END AS appeared,
       CASE WHEN m.n < (SELECT max(n) FROM months) THEN NOT EXISTS (
           FROM counted o JOIN months p USING (landed_month) WHERE p.n = m.n + 1 AND o.field = c.field AND o.kind = c.kind) END AS vanished
FROM counted c JOIN months m USING (landed_month)
