-- Exports, imports and the balance per month, province and partner.
SELECT date, province, destination,
       CAST(sum(value) FILTER (WHERE trade_type = 'Export') AS DECIMAL(38, 2)) AS export_value,
       CAST(sum(value) FILTER (WHERE trade_type = 'Import') AS DECIMAL(38, 2)) AS import_value,
       CAST(coalesce(sum(value) FILTER (WHERE trade_type = 'Export'), 0)
            - coalesce(sum(value) FILTER (WHERE trade_type = 'Import'), 0) AS DECIMAL(38, 2)) AS balance
FROM chapter_summary
GROUP BY date, province, destination
