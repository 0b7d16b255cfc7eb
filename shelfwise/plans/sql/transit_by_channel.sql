-- needs: own_rows
SELECT product_id,
  CAST(sum(CASE WHEN channel = '7日达' THEN units ELSE 0 END) AS BIGINT) AS express,
  CAST(sum(CASE WHEN channel = '普快' THEN units ELSE 0 END) AS BIGINT) AS fast,
  CAST(sum(CASE WHEN channel = '普慢' THEN units ELSE 0 END) AS BIGINT) AS slow
FROM own_rows
WHERE snapshot_date = (SELECT max(snapshot_date) FROM own_stock WHERE snapshot_date <= DATE '2025-09-30')
  AND tier = 'transit' AND channel IN ('7日达', '普快', '普慢')
GROUP BY product_id
