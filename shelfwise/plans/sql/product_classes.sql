-- needs: order_facts
WITH lines AS (
  SELECT product_id, day, units,
    CASE WHEN amount IS NULL OR trim(amount) = '' THEN 0
         WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END AS amount
  FROM order_facts WHERE day BETWEEN DATE '2025-03-03' AND DATE '2025-09-28' AND coalesce(trim(status), '') <> '已取消'),
weekly AS (
  SELECT p.product_id, w.week, coalesce(sum(l.units), 0) AS units
  FROM (SELECT DISTINCT product_id FROM lines) p CROSS JOIN (SELECT unnest(range(30)) AS week) w
  LEFT JOIN lines l ON l.product_id = p.product_id AND date_diff('day', DATE '2025-03-03', l.day) // 7 = w.week
  GROUP BY ALL),
steady AS (SELECT product_id, CASE WHEN avg(units) <> 0 THEN stddev_pop(units) / avg(units) END AS variation FROM weekly GROUP BY product_id),
ranked AS (
  SELECT product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, CASE WHEN sum(revenue) OVER () = 0 THEN 0 ELSE
    CAST(coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
    / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_before
  FROM (SELECT product_id, coalesce(sum(amount), 0) AS revenue FROM lines GROUP BY product_id))
SELECT product_id, revenue, share_before, CASE WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS value_class,
  variation, CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM ranked JOIN steady USING (product_id)
