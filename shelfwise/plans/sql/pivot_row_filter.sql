-- needs: pivot_rows
SELECT order_id, shipment_id, ordered_at, offer_id, cluster, status, month, units, CAST(amount AS DOUBLE) AS amount FROM pivot_rows
WHERE coalesce((status = '已送达' AND units >= 2) OR (regexp_matches(cluster, '(?i)^(ЮЖНЫЙ|ЗАПАДНЫЙ)') AND month IN ('2025-08', '2025-09')), false)
