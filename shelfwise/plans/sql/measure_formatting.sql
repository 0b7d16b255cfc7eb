-- needs: pivot_rows
WITH g AS (
  SELECT 2 AS level, cluster, status, month, sum(amount) AS a, count(*) AS n, sum(units) AS u FROM pivot_rows GROUP BY cluster, status, month
  UNION ALL SELECT 1, cluster, NULL, month, sum(amount), count(*), sum(units) FROM pivot_rows GROUP BY cluster, month
  UNION ALL SELECT 0, NULL, NULL, month, sum(amount), count(*), sum(units) FROM pivot_rows GROUP BY month),
pp AS (SELECT CAST(level AS INTEGER) AS level, cluster, status, month, CAST(a AS DOUBLE) AS amount_sum, n AS line_count,
  CAST(coalesce(u, 0) AS BIGINT) AS units_sum,
  CASE WHEN u IS NOT NULL AND u <> 0 THEN CAST(a AS DOUBLE) / CAST(u AS DOUBLE) ELSE 0.0 END AS avg_price
FROM g)
SELECT level, cluster, status, month,
  format('{:,.2f}', CAST(round(CAST(amount_sum AS DECIMAL(38,10)), 2) AS DOUBLE)) || ' ₽' AS amount_text,
  format('{:,}', line_count) AS count_text
FROM pp
