-- needs: stored_orders
SELECT order_id, shipment_id, ordered_at, offer_id,
  md5(coalesce(order_id, '') || chr(31) || coalesce(shipment_id, '') || chr(31) || coalesce(ordered_at, '') || chr(31) || coalesce(offer_id, '')) AS fingerprint
FROM stored_orders
