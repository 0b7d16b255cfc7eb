-- needs: stored_orders
WITH t AS (SELECT *, CASE WHEN regexp_full_match(ordered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(ordered_at, '%Y-%m-%d %H:%M:%S') END AS ts FROM stored_orders)
SELECT order_id, shipment_id, ordered_at, offer_id, ts AS ordered_ts, CAST(ts AS DATE) AS day, ts IS NOT NULL AS valid FROM t
