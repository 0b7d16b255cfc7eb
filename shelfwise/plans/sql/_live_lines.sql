-- needs: order_facts
live_lines AS (
  SELECT order_id, shipment_id, ordered_at, offer_id, product_id, day, trim(status) AS status, units, cluster,
    coalesce(CASE WHEN amount IS NULL OR trim(amount) = '' THEN 0
                  WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END, 0) AS amount
  FROM order_facts WHERE coalesce(trim(status) <> '已取消', true)
)
