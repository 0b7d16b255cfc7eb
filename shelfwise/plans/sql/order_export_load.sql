-- needs: stored_orders
SELECT batch_id, row_no, order_id, shipment_id, ordered_at, shipped_at, offer_id, product_id, product_name, status, units, unit_price, amount, cluster
FROM stored_orders
