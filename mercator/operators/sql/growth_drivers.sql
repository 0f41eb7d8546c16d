-- Each partner's yearly change by prices, quantities, new and ended products.
WITH yearly AS (
    SELECT trade_type, destination, year, hs_code, sum(value) AS v,
           sum(value) FILTER (p) AS pv, sum(quantity) FILTER (p) AS pq,
           count(DISTINCT uom) FILTER (p) AS units, min(uom) FILTER (p) AS unit
    FROM (SELECT *, coalesce(value > 0 AND quantity > 0 AND uom <> 'N/A', false) AS p FROM clean_fact)
    WHERE destination IS NOT NULL
    GROUP BY ALL
),
partner_years AS (SELECT DISTINCT trade_type, destination, year FROM yearly),
reported AS (
    SELECT n.trade_type, n.destination, n.year
    FROM partner_years n JOIN partner_years o
      ON n.trade_type = o.trade_type AND n.destination = o.destination AND n.year = o.year + 1
),
codes AS (
    SELECT r.*, y.hs_code FROM reported r JOIN yearly y
      ON y.trade_type = r.trade_type AND y.destination = r.destination AND y.year IN (r.year, r.year - 1)
    GROUP BY ALL
),
sides AS (
    SELECT c.*, n.v AS v1, o.v AS v0,
           coalesce(n.units = 1 AND o.units = 1 AND n.unit = o.unit, false) AS measured,
           CAST(n.pv AS DOUBLE) / n.pq AS p1, CAST(o.pv AS DOUBLE) / o.pq AS p0
    FROM codes c
    LEFT JOIN yearly n ON n.trade_type = c.trade_type AND n.destination = c.destination AND n.hs_code = c.hs_code AND n.year = c.year
    LEFT JOIN yearly o ON o.trade_type = c.trade_type AND o.destination = c.destination AND o.hs_code = c.hs_code AND o.year = c.year - 1
)
SELECT trade_type, destination, year,
       CAST(sum(coalesce(v1, 0) - coalesce(v0, 0)) AS DECIMAL(38, 2)) AS value_change,
       coalesce(sum((p1 - p0) * (v0 / p0 + v1 / p1) / 2) FILTER (measured), 0) AS price_effect,
       coalesce(sum((v1 / p1 - v0 / p0) * (p0 + p1) / 2) FILTER (measured), 0) AS quantity_effect,
       CAST(coalesce(sum(v1) FILTER (v0 IS NULL), 0) AS DECIMAL(38, 2)) AS new_products,
       CAST(coalesce(-sum(v0) FILTER (v1 IS NULL), 0) AS DECIMAL(38, 2)) AS ended_products,
       CAST(coalesce(sum(v1 - v0) FILTER (NOT measured AND v0 IS NOT NULL AND v1 IS NOT NULL), 0) AS DECIMAL(38, 2)) AS unmeasured
FROM sides
GROUP BY ALL
