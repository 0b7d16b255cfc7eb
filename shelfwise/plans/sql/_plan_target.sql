-- needs: order_facts, own_rows
plan_target_days AS (SELECT CAST(range AS DATE) AS report_date FROM range(DATE '2025-09-30', DATE '2025-09-30' + 1, INTERVAL 1 DAY)),
plan_target_daily AS (SELECT product_id, day, sum(units) AS u FROM order_facts WHERE day BETWEEN DATE '2025-09-30' - 89 AND DATE '2025-09-30' GROUP BY ALL),
plan_target_sums AS (
  SELECT report_date, product_id,
    coalesce(sum(CASE WHEN day > report_date - 7 THEN u END), 0) AS sum_7,
    coalesce(sum(CASE WHEN day > report_date - 14 THEN u END), 0) AS sum_14,
    coalesce(sum(CASE WHEN day > report_date - 28 THEN u END), 0) AS sum_28,
    coalesce(sum(CASE WHEN day > report_date - 60 THEN u END), 0) AS sum_60,
    coalesce(sum(u), 0) AS sum_90,
    CAST(coalesce(max(CASE WHEN day > report_date - 28 THEN u END), 0) AS BIGINT) AS peak_28
  FROM plan_target_days JOIN plan_target_daily ON day BETWEEN report_date - 89 AND report_date GROUP BY ALL),
plan_target_rates AS (SELECT *, list_reverse_sort([sum_7 / 7.0, sum_14 / 14.0, sum_28 / 28.0, sum_60 / 60.0, sum_90 / 90.0]) AS r FROM plan_target_sums),
plan_target_demand AS (SELECT report_date, product_id, peak_28,
    CASE WHEN r[1] + r[2] + r[3] > 0 THEN CAST(floor(r[1] * r[1] / (r[1] + r[2] + r[3])) + floor(r[2] * r[2] / (r[1] + r[2] + r[3])) + floor(r[3] * r[3] / (r[1] + r[2] + r[3])) AS BIGINT) ELSE 0 END AS velocity
  FROM plan_target_rates),
plan_target_fsnap AS (SELECT report_date, (SELECT max(snapshot_date) FROM stock_snapshots s WHERE s.snapshot_date <= d.report_date) AS sd FROM plan_target_days d),
plan_target_osnap AS (SELECT report_date, (SELECT max(snapshot_date) FROM own_stock s WHERE s.snapshot_date <= d.report_date) AS sd FROM plan_target_days d),
plan_target_fbo AS (SELECT snapshot_date, CAST(sku AS VARCHAR) AS product_id, sum(free_to_sell) AS fa, sum(promised) AS fi FROM (SELECT DISTINCT * FROM stock_snapshots) GROUP BY ALL),
plan_target_own AS (SELECT snapshot_date, product_id,
    sum(CASE WHEN tier = 'overseas' THEN units ELSE 0 END) AS overseas,
    sum(CASE WHEN tier = 'transit' AND channel = '7日达' THEN units ELSE 0 END) AS express,
    sum(CASE WHEN tier = 'transit' AND channel = '普快' THEN units ELSE 0 END) AS fast,
    sum(CASE WHEN tier = 'transit' AND channel = '普慢' THEN units ELSE 0 END) AS slow,
    sum(CASE WHEN tier = 'local' THEN units ELSE 0 END) AS local,
    sum(CASE WHEN tier = 'purchased' THEN units ELSE 0 END) AS purchased
  FROM own_rows GROUP BY ALL),
plan_target_base AS (
  SELECT d.report_date, p.product_id, p.landed_cost, p.purchase_cost,
    coalesce(m.velocity, 0) AS velocity, coalesce(m.peak_28, 0) AS peak_28,
    CAST(coalesce(f.fa, 0) AS BIGINT) AS fbo_available, CAST(coalesce(f.fi, 0) AS BIGINT) AS fbo_inbound,
    CAST(coalesce(o.overseas, 0) AS BIGINT) AS overseas, CAST(coalesce(o.express, 0) AS BIGINT) AS express,
    CAST(coalesce(o.fast, 0) AS BIGINT) AS fast, CAST(coalesce(o.slow, 0) AS BIGINT) AS slow,
    CAST(coalesce(o.local, 0) AS BIGINT) AS local, CAST(coalesce(o.purchased, 0) AS BIGINT) AS purchased
  FROM products p CROSS JOIN plan_target_days d
  LEFT JOIN plan_target_demand m ON m.report_date = d.report_date AND m.product_id = p.product_id
  LEFT JOIN plan_target_fsnap fs ON fs.report_date = d.report_date
  LEFT JOIN plan_target_fbo f ON f.snapshot_date = fs.sd AND f.product_id = p.product_id
  LEFT JOIN plan_target_osnap os ON os.report_date = d.report_date
  LEFT JOIN plan_target_own o ON o.snapshot_date = os.sd AND o.product_id = p.product_id),
plan_target_cov AS (
  SELECT *,
    CASE WHEN velocity > 0 THEN fbo_available // velocity ELSE 0 END AS c1,
    CASE WHEN velocity > 0 THEN fbo_inbound // velocity ELSE 0 END AS c2,
    CASE WHEN velocity > 0 THEN overseas // velocity ELSE 0 END AS c3,
    CASE WHEN velocity > 0 THEN express // velocity ELSE 0 END AS c4,
    CASE WHEN velocity > 0 THEN fast // velocity ELSE 0 END AS c5,
    CASE WHEN velocity > 0 THEN slow // velocity ELSE 0 END AS c6,
    CASE WHEN velocity > 0 THEN local // velocity ELSE 0 END AS c7,
    CASE WHEN velocity > 0 THEN purchased // velocity ELSE 0 END AS c8
  FROM plan_target_base),
plan_target_c AS (
  SELECT * EXCLUDE (c1, c2, c3, c4, c5, c6, c7, c8),
    c1 AS cover_1, c1 + c2 AS cover_2, c1 + c2 + c3 AS cover_3, c1 + c2 + c3 + c4 AS cover_4,
    c1 + c2 + c3 + c4 + c5 AS cover_5, c1 + c2 + c3 + c4 + c5 + c6 AS cover_6,
    c1 + c2 + c3 + c4 + c5 + c6 + c7 AS cover_7, c1 + c2 + c3 + c4 + c5 + c6 + c7 + c8 AS cover_8
  FROM plan_target_cov),
plan_target AS (
  SELECT *,
    CAST(greatest(0, cover_8 - 40) * velocity AS BIGINT) AS promotable,
    CAST(peak_28 * 15 AS BIGINT) AS overseas_buffer,
    CAST((40 - cover_8) * velocity AS BIGINT) AS cover_gap,
    CAST(velocity * 20 AS BIGINT) AS transit_buffer,
    CAST(greatest(0, peak_28 * 15 + (40 - cover_8) * velocity + velocity * 20) AS BIGINT) AS purchase,
    CASE WHEN velocity > 0 THEN CAST(trunc(greatest(0, peak_28 * 15 + (40 - cover_8) * velocity + velocity * 20) / velocity + cover_8) AS BIGINT) ELSE cover_8 END AS cover_after,
    CAST(trunc((CAST((sign(CAST(CAST(((fbo_available + fbo_inbound + overseas) * round(coalesce(landed_cost, 0), 2)) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((11.5) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST(((fbo_available + fbo_inbound + overseas) * round(coalesce(landed_cost, 0), 2)) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((11.5) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((11.5) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)))
         + round((express + fast + slow + local + purchased) * round(coalesce(purchase_cost, 0), 2), 2)) AS BIGINT) AS stock_value
  FROM plan_target_c)
