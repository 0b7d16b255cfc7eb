-- needs: order_facts
WITH l AS (
  SELECT day, product_id, units,
    coalesce(CASE WHEN unit_price IS NULL OR trim(unit_price) = '' THEN 0
         WHEN regexp_full_match(replace(regexp_replace(unit_price, '[ \x{00A0}]', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(replace(regexp_replace(unit_price, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(18,2)) END, 0) AS price
  FROM order_facts WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-09-15'),
g AS (SELECT day, product_id, CAST(coalesce(sum(units), 0) AS BIGINT) AS units, sum(price) AS ps, count(*) AS lines FROM l GROUP BY ALL)
SELECT day, product_id, units, CAST(ps AS DECIMAL(18,2)) AS price_sum,
  CAST((CAST((sign(CAST(CAST((ps) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((lines) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((ps) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((lines) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((lines) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS DECIMAL(18,2)) AS price_mean, lines
FROM g
