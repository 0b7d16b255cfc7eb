-- needs: order_facts
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_facts WHERE coalesce(trim(status), '') <> '已取消'),
each AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT p.product_a, p.product_b, p.orders_together, a.n AS orders_a, b.n AS orders_b,
  p.orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL) p
JOIN each a ON a.product_id = p.product_a JOIN each b ON b.product_id = p.product_b
