-- needs: name_keys
cluster_lookup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT k.name_key, w.warehouse_id, t.cluster_id, t.name AS cluster, t.cluster_label, t.safety_days,
      row_number() OVER (PARTITION BY k.name_key ORDER BY t.cluster_id, w.warehouse_id) AS rn
    FROM (SELECT cluster_id, name, cluster_label, safety_days, unnest(logistic_clusters) AS lc FROM cluster_tree) t,
         LATERAL (SELECT unnest(t.lc.warehouses) AS w) u(w)
    JOIN name_keys k ON k.raw = w.name) WHERE rn = 1
)
