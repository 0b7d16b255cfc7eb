-- needs: order_facts
demand_target_daily AS (
  SELECT product_id, day, sum(units) AS u FROM order_facts
  WHERE day BETWEEN DATE '2025-09-30' - 89 AND DATE '2025-09-30' GROUP BY ALL
),
demand_target_sums AS (
  SELECT product_id,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 7 THEN u END), 0) AS BIGINT) AS sum_7,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 14 THEN u END), 0) AS BIGINT) AS sum_14,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 28 THEN u END), 0) AS BIGINT) AS sum_28,
    CAST(coalesce(sum(CASE WHEN day > DATE '2025-09-30' - 60 THEN u END), 0) AS BIGINT) AS sum_60,
    CAST(coalesce(sum(u), 0) AS BIGINT) AS sum_90, coalesce(max(CASE WHEN day > DATE '2025-09-30' - 28 THEN u END), 0) AS peak_28
  FROM demand_target_daily GROUP BY product_id
),
demand_target_top AS (
  SELECT *, list_reverse_sort([sum_7 / 7.0, sum_14 / 14.0, sum_28 / 28.0, sum_60 / 60.0, sum_90 / 90.0]) AS rates
  FROM demand_target_sums
),
demand_target AS (
  SELECT * EXCLUDE (rates, t1, t2, t3),
    CASE WHEN t1 + t2 + t3 > 0 THEN CAST(floor(t1 * t1 / (t1 + t2 + t3)) + floor(t2 * t2 / (t1 + t2 + t3)) + floor(t3 * t3 / (t1 + t2 + t3)) AS BIGINT) ELSE 0 END AS velocity,
    CASE WHEN t1 + t2 + t3 > 0 THEN t1 * t1 / (t1 + t2 + t3) + t2 * t2 / (t1 + t2 + t3) + t3 * t3 / (t1 + t2 + t3) ELSE 0.0 END AS velocity_exact,
    [t1, t2, t3] AS top_rates
  FROM (SELECT *, rates[1] AS t1, rates[2] AS t2, rates[3] AS t3 FROM demand_target_top)
)
