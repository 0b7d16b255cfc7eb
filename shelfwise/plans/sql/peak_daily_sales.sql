-- needs: order_facts
WITH d AS (SELECT product_id, day, sum(units) AS u FROM order_facts
           WHERE day BETWEEN DATE '2025-09-03' AND DATE '2025-09-30' GROUP BY ALL)
SELECT product_id, CAST(coalesce(max(u), 0) AS BIGINT) AS peak_28,
  min(CASE WHEN u = m THEN day END) AS peak_day
FROM (SELECT *, max(u) OVER (PARTITION BY product_id) AS m FROM d) GROUP BY product_id
