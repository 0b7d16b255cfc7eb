SELECT CAST(d.range AS DATE) AS report_date, p.product_id, p.offer_id, c.name AS cluster
FROM products p CROSS JOIN range(DATE '2025-09-24', DATE '2025-10-01', INTERVAL 1 DAY) d CROSS JOIN cluster_tree c
