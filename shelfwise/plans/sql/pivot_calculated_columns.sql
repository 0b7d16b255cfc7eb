-- needs: stored_orders
WITH t AS (
  SELECT order_id, shipment_id, ordered_at, offer_id,
    coalesce(CASE WHEN unit_price IS NULL OR trim(unit_price) = '' THEN 0
         WHEN regexp_full_match(replace(regexp_replace(unit_price, '[ \x{00A0}]', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(replace(regexp_replace(unit_price, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(18,2)) END, 0) AS p,
    coalesce(CASE WHEN units IS NULL OR trim(units) = '' THEN 0
         WHEN regexp_full_match(replace(trim(units), ',', ''), '-?[0-9]{1,18}') THEN CAST(replace(trim(units), ',', '') AS BIGINT) END, 0) AS u,
    coalesce(CASE WHEN amount IS NULL OR trim(amount) = '' THEN 0
         WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END, 0) AS a
  FROM stored_orders),
c AS (SELECT *, p * u AS list_value FROM t),
d AS (SELECT *, list_value - a AS discount FROM c)
SELECT order_id, shipment_id, ordered_at, offer_id, CAST(round(list_value, 4) AS DOUBLE) AS list_value, CAST(round(discount, 4) AS DOUBLE) AS discount,
  CAST(CASE WHEN list_value = 0 THEN 0 ELSE (CAST((sign(CAST(CAST((100 * discount) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((list_value) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((100 * discount) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10000 + abs(CAST(CAST((list_value) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((list_value) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))) END AS DOUBLE) AS discount_pct
FROM d
