WITH m AS (SELECT max(batch_id) AS mb FROM order_lines),
nb AS (SELECT * FROM order_lines WHERE batch_id = (SELECT mb FROM m)),
older AS (SELECT DISTINCT coalesce(order_id, '') AS a, coalesce(shipment_id, '') AS b, coalesce(ordered_at, '') AS c, coalesce(offer_id, '') AS d
          FROM order_lines WHERE batch_id < (SELECT mb FROM m)),
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(order_id, ''), coalesce(shipment_id, ''), coalesce(ordered_at, ''), coalesce(offer_id, '') ORDER BY row_no) AS rn FROM nb) WHERE rn = 1)
SELECT batch_id, row_no, order_id, shipment_id, ordered_at, offer_id, status FROM firsts
WHERE (coalesce(order_id, ''), coalesce(shipment_id, ''), coalesce(ordered_at, ''), coalesce(offer_id, '')) NOT IN (SELECT (a, b, c, d) FROM older)
