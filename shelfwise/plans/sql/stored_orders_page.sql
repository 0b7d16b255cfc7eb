-- needs: stored_orders
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY coalesce(order_id, '') COLLATE "C", coalesce(shipment_id, '') COLLATE "C", coalesce(ordered_at, '') COLLATE "C", coalesce(offer_id, '') COLLATE "C") AS position,
    order_id, shipment_id, ordered_at, offer_id, product_id, status FROM stored_orders)
WHERE position BETWEEN 101 AND 150
