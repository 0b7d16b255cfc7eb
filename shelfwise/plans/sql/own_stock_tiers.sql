-- needs: own_rows
SELECT product_id, tier, CAST(sum(units) AS BIGINT) AS units FROM own_rows
WHERE snapshot_date = (SELECT max(snapshot_date) FROM own_stock WHERE snapshot_date <= DATE '2025-09-30')
  AND tier IN ('overseas', 'local', 'purchased', 'transit')
GROUP BY ALL
