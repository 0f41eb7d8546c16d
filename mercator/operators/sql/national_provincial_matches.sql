-- Distinct national records with how often national and provincial files hold them.
WITH trimmed AS (
    SELECT date, trim(trade_type, ' ') AS trade_type, trim(destination, ' ') AS destination, trim(hs_code, ' ') AS hs_code,
           value, quantity, trim(uom, ' ') AS uom, trim(province, ' ') AS province
    FROM trade_fact
),
counted AS (
    SELECT date, trade_type, destination, hs_code, value, quantity, uom,
           count(*) FILTER (province = 'Canada (Total)') AS national_count,
           count(*) FILTER (province <> 'Canada (Total)') AS provincial_count
    FROM trimmed
    GROUP BY ALL
)
SELECT *, least(national_count, provincial_count) AS matched_count FROM counted WHERE national_count > 0
