name_keys AS (
  SELECT raw, upper(replace(replace(regexp_replace(regexp_replace(raw, '[\s\x{00A0}]+', ' ', 'g'), '^ | $', '', 'g'), 'Ё', 'Е'), 'ё', 'Е')) AS name_key
  FROM (SELECT DISTINCT raw FROM (
      SELECT warehouse_name AS raw FROM stock_snapshots
      UNION SELECT w.name FROM (SELECT unnest(lc.warehouses) AS w FROM (SELECT unnest(logistic_clusters) AS lc FROM cluster_tree))) WHERE raw IS NOT NULL)
)
