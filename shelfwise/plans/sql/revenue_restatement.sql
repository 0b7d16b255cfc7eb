-- needs: order_facts
WITH typed AS (
  SELECT coalesce(order_id, '') AS k1, coalesce(shipment_id, '') AS k2, coalesce(ordered_at, '') AS k3, coalesce(offer_id, '') AS k4, batch_id, row_no,
    coalesce(trim(status), '') AS status, CASE WHEN coalesce(trim(status), '') = '已取消' THEN 0 ELSE coalesce(
      CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END, 0) END AS revenue
  FROM order_lines),
newest AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY k1, k2, k3, k4 ORDER BY batch_id DESC, row_no DESC) = 1),
firsts AS (
  SELECT f.day, f.product_id, t.k1, t.k2, t.k3, t.k4, t.status, t.revenue
  FROM order_facts f JOIN (SELECT DISTINCT * FROM typed) t ON t.batch_id = f.batch_id AND t.row_no = f.row_no
    AND t.k1 = f.order_id AND t.k2 = f.shipment_id AND t.k3 = f.ordered_at AND t.k4 = f.offer_id)
SELECT f.day, f.product_id, count(*) AS lines, count(*) FILTER (f.status <> n.status) AS changed, CAST(sum(f.revenue) AS DECIMAL(18,2)) AS stored_revenue,
  CAST(sum(n.revenue) AS DECIMAL(18,2)) AS current_revenue, CAST(sum(n.revenue) - sum(f.revenue) AS DECIMAL(18,2)) AS correction
FROM firsts f JOIN newest n USING (k1, k2, k3, k4) GROUP BY f.day, f.product_id
