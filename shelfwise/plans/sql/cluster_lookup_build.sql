-- needs: cluster_lookup
SELECT name_key, warehouse_id, cluster_id, cluster, cluster_label, safety_days FROM cluster_lookup
