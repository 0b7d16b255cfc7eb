-- needs: warehouse_stock
WITH l AS (SELECT * FROM warehouse_stock WHERE snapshot_date = (SELECT max(snapshot_date) FROM warehouse_stock WHERE snapshot_date <= DATE '2025-09-30'))
SELECT sku, cluster, CAST(sum(free_to_sell) AS BIGINT) AS free_to_sell, CAST(sum(promised) AS BIGINT) AS promised FROM l GROUP BY sku, cluster
UNION ALL
SELECT sku, NULL, CAST(sum(free_to_sell) AS BIGINT), CAST(sum(promised) AS BIGINT) FROM l GROUP BY sku
