-- Number of fact rows.
SELECT CAST(count(*) AS BIGINT) AS n FROM trade_fact
