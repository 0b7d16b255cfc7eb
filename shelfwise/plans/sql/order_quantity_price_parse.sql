-- needs: stored_orders
SELECT order_id, shipment_id, ordered_at, offer_id,
  CASE WHEN units IS NULL OR trim(units) = '' THEN 0
       WHEN regexp_full_match(replace(trim(units), ',', ''), '-?[0-9]{1,18}') THEN CAST(replace(trim(units), ',', '') AS BIGINT) END AS units_value,
  CASE WHEN unit_price IS NULL OR trim(unit_price) = '' THEN 0
       WHEN regexp_full_match(replace(regexp_replace(unit_price, '[ \x{00A0}]', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
       THEN CAST(replace(regexp_replace(unit_price, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS price_value,
  CASE WHEN amount IS NULL OR trim(amount) = '' THEN 0
       WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END AS amount_value
FROM stored_orders
