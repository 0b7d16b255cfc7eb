-- needs: order_facts
WITH d AS (SELECT product_id, day, sum(units) AS u FROM order_facts
           WHERE day BETWEEN DATE '2025-09-03' AND DATE '2025-09-30' GROUP BY ALL),
p AS (SELECT product_id, CAST(coalesce(max(u), 0) AS BIGINT) AS peak_28 FROM d GROUP BY product_id)
SELECT product_id, peak_28 FROM p ORDER BY peak_28 DESC, product_id LIMIT 1
