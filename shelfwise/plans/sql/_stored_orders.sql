stored_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY coalesce(order_id, ''), coalesce(shipment_id, ''), coalesce(ordered_at, ''), coalesce(offer_id, '')
      ORDER BY batch_id, row_no) AS rn
    FROM order_lines) WHERE rn = 1
)
