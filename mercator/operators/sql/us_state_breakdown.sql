-- Value of United States rows per flow and destination state, with the share of the flow.
WITH groups AS (
    SELECT trade_type, destination_state, CAST(sum(value) AS DECIMAL(38, 2)) AS value, count(*) AS records
    FROM trade_fact
    WHERE starts_with(destination, 'USA - ')
    GROUP BY trade_type, destination_state
),
shares AS (
    SELECT *, CAST(value AS DOUBLE) * 100.0 / nullif(CAST(sum(value) OVER (PARTITION BY trade_type) AS DOUBLE), 0) AS share
    FROM groups
)
SELECT trade_type, destination_state, value, CAST(records AS BIGINT) AS records,
       sign(share) * floor(abs(share) * 100 + 0.5) / 100 AS pct_of_flow
FROM shares
