-- needs: volumes, brackets
WITH v AS (SELECT product_id, litres, greatest(litres, 0) AS v FROM volumes),
hit AS (SELECT v.product_id, min(b.position) AS position FROM v JOIN brackets b ON v.v >= b.low - 1e-9 AND v.v <= b.high + 1e-9 GROUP BY v.product_id)
SELECT v.product_id, v.litres, coalesce(hit.position, (SELECT position FROM last_bracket)) AS position,
  coalesce(b.fee, (SELECT fee FROM last_bracket)) AS fee
FROM v LEFT JOIN hit USING (product_id) LEFT JOIN brackets b ON b.position = hit.position
