-- needs: cluster_lookup
warehouse_stock AS (
  SELECT s.snapshot_date, s.sku, k.name_key AS warehouse, coalesce(any_value(l.cluster), 'UNKNOWN') AS cluster,
    CAST(sum(s.free_to_sell) AS BIGINT) AS free_to_sell, CAST(sum(s.promised) AS BIGINT) AS promised, CAST(sum(s.reserved) AS BIGINT) AS reserved
  FROM (SELECT DISTINCT * FROM stock_snapshots) s
  JOIN name_keys k ON k.raw = s.warehouse_name
  LEFT JOIN cluster_lookup l ON l.name_key = k.name_key
  GROUP BY 1, 2, 3
)
