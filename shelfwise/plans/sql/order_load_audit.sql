WITH k AS (SELECT batch_id, coalesce(order_id, '') AS a, coalesce(shipment_id, '') AS b, coalesce(ordered_at, '') AS c, coalesce(offer_id, '') AS d FROM order_lines),
kb AS (SELECT DISTINCT batch_id, a, b, c, d FROM k),
f AS (SELECT a, b, c, d, min(batch_id) AS fb FROM kb GROUP BY ALL),
per AS (SELECT kb.batch_id, count(*) AS unique_keys, count(*) FILTER (WHERE kb.batch_id > f.fb) AS already_stored
        FROM kb JOIN f USING (a, b, c, d) GROUP BY kb.batch_id),
rr AS (SELECT batch_id, count(*) AS rows_read FROM order_lines GROUP BY batch_id)
SELECT rr.batch_id, rows_read, unique_keys, already_stored, unique_keys - already_stored AS inserted
FROM rr JOIN per USING (batch_id)
