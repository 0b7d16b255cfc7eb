-- needs: order_facts, own_rows
WITH sd AS (SELECT DISTINCT snapshot_date FROM stock_snapshots),
d AS (SELECT product_id, day, sum(units) AS u FROM order_facts GROUP BY ALL),
s AS (SELECT snapshot_date, product_id,
    coalesce(sum(CASE WHEN day > snapshot_date - 7 THEN u END), 0) AS s7, coalesce(sum(CASE WHEN day > snapshot_date - 14 THEN u END), 0) AS s14,
    coalesce(sum(CASE WHEN day > snapshot_date - 28 THEN u END), 0) AS s28, coalesce(sum(CASE WHEN day > snapshot_date - 60 THEN u END), 0) AS s60,
    coalesce(sum(u), 0) AS s90
  FROM sd JOIN d ON day BETWEEN snapshot_date - 89 AND snapshot_date GROUP BY ALL),
r AS (SELECT snapshot_date, product_id, list_reverse_sort([s7 / 7.0, s14 / 14.0, s28 / 28.0, s60 / 60.0, s90 / 90.0]) AS r FROM s),
v AS (SELECT snapshot_date, product_id,
  CASE WHEN r[1] + r[2] + r[3] > 0 THEN CAST(floor(r[1] * r[1] / (r[1] + r[2] + r[3])) + floor(r[2] * r[2] / (r[1] + r[2] + r[3])) + floor(r[3] * r[3] / (r[1] + r[2] + r[3])) AS BIGINT) ELSE 0 END AS velocity FROM r),
f AS (SELECT snapshot_date, CAST(sku AS VARCHAR) AS product_id, sum(free_to_sell) AS fa, sum(promised) AS fi FROM (SELECT DISTINCT * FROM stock_snapshots) GROUP BY ALL),
o AS (SELECT snapshot_date, product_id,
    sum(CASE WHEN tier = 'overseas' THEN units ELSE 0 END) AS t3,
    sum(CASE WHEN tier = 'transit' AND channel = '7日达' THEN units ELSE 0 END) AS t4,
    sum(CASE WHEN tier = 'transit' AND channel = '普快' THEN units ELSE 0 END) AS t5,
    sum(CASE WHEN tier = 'transit' AND channel = '普慢' THEN units ELSE 0 END) AS t6,
    sum(CASE WHEN tier = 'local' THEN units ELSE 0 END) AS t7,
    sum(CASE WHEN tier = 'purchased' THEN units ELSE 0 END) AS t8
  FROM own_rows GROUP BY ALL),
b AS (SELECT sd.snapshot_date, p.product_id, coalesce(v.velocity, 0) AS velocity,
    coalesce(f.fa, 0) AS t1, coalesce(f.fi, 0) AS t2, coalesce(o.t3, 0) AS t3, coalesce(o.t4, 0) AS t4, coalesce(o.t5, 0) AS t5,
    coalesce(o.t6, 0) AS t6, coalesce(o.t7, 0) AS t7, coalesce(o.t8, 0) AS t8
  FROM products p CROSS JOIN sd
  LEFT JOIN v ON v.snapshot_date = sd.snapshot_date AND v.product_id = p.product_id
  LEFT JOIN f ON f.snapshot_date = sd.snapshot_date AND f.product_id = p.product_id
  LEFT JOIN o ON o.snapshot_date = sd.snapshot_date AND o.product_id = p.product_id)
SELECT snapshot_date, product_id, velocity, CAST(t1 + t2 + t3 + t4 + t5 + t6 + t7 + t8 AS BIGINT) AS total_units,
  CAST(CASE WHEN velocity > 0 THEN t1 // velocity + t2 // velocity + t3 // velocity + t4 // velocity + t5 // velocity + t6 // velocity + t7 // velocity + t8 // velocity ELSE 0 END AS BIGINT) AS cover_8
FROM b
