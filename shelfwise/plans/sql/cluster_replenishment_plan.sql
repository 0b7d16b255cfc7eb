-- needs: order_facts, warehouse_stock
WITH cf AS (SELECT *, nullif(upper(trim(regexp_replace(cluster, '\s+', ' ', 'g'))), '') AS ckey FROM order_facts),
cd_daily AS (
  SELECT product_id, ckey, day, sum(units) AS u FROM cf
  WHERE day BETWEEN DATE '2025-09-30' - 89 AND DATE '2025-09-30' GROUP BY ALL
),
cd_sums AS (
  SELECT product_id, ckey,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 7 THEN u END), 0) AS BIGINT) AS sum_7,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 14 THEN u END), 0) AS BIGINT) AS sum_14,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 28 THEN u END), 0) AS BIGINT) AS sum_28,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 60 THEN u END), 0) AS BIGINT) AS sum_60,
    CAST(coalesce(sum(u), 0) AS BIGINT) AS sum_90
  FROM cd_daily GROUP BY product_id, ckey
),
cd_top AS (
  SELECT *, list_reverse_sort([sum_7 / 7.0, sum_14 / 14.0, sum_28 / 28.0, sum_60 / 60.0, sum_90 / 90.0]) AS rates
  FROM cd_sums
),
cd AS (
  SELECT * EXCLUDE (rates, t1, t2, t3),
    CASE WHEN t1 + t2 + t3 > 0 THEN CAST(floor(t1 * t1 / (t1 + t2 + t3)) + floor(t2 * t2 / (t1 + t2 + t3)) + floor(t3 * t3 / (t1 + t2 + t3)) AS BIGINT) ELSE 0 END AS velocity,
    CASE WHEN t1 + t2 + t3 > 0 THEN t1 * t1 / (t1 + t2 + t3) + t2 * t2 / (t1 + t2 + t3) + t3 * t3 / (t1 + t2 + t3) ELSE 0.0 END AS velocity_exact,
    [t1, t2, t3] AS top_rates
  FROM (SELECT *, rates[1] AS t1, rates[2] AS t2, rates[3] AS t3 FROM cd_top)
),
st AS (SELECT CAST(sku AS VARCHAR) AS product_id, cluster, sum(free_to_sell) AS fa, sum(promised) AS fi FROM warehouse_stock
       WHERE snapshot_date = (SELECT max(snapshot_date) FROM warehouse_stock WHERE snapshot_date <= DATE '2025-09-30') GROUP BY ALL),
b AS (
  SELECT p.product_id, c.name AS cluster, coalesce(cd.velocity, 0) AS v, CAST(coalesce(st.fa, 0) AS BIGINT) AS fbo_available,
    CAST(coalesce(st.fi, 0) AS BIGINT) AS fbo_inbound, CAST(coalesce(c.safety_days, 0) AS BIGINT) AS safety_days
  FROM products p CROSS JOIN cluster_tree c
  LEFT JOIN cd ON cd.product_id = p.product_id AND cd.ckey = upper(c.name)
  LEFT JOIN st ON st.product_id = p.product_id AND st.cluster = c.name),
cv AS (SELECT *, CASE WHEN v > 0 THEN fbo_available // v ELSE 0 END AS ca,
  CASE WHEN v > 0 THEN fbo_available // v + fbo_inbound // v ELSE 0 END AS ci FROM b)
SELECT DATE '2025-09-30' AS report_date, product_id, cluster, v AS velocity, fbo_available, fbo_inbound,
  ca AS cover_available, ci AS cover_inbound, safety_days,
  CAST(greatest(0, safety_days - ci) * v AS BIGINT) AS replenish, CAST(greatest(0, ci - safety_days) * v AS BIGINT) AS promotable
FROM cv
