-- needs: priced_fortnight
SELECT coalesce(upper(trim(cluster)), '') AS cluster, strftime(day, '%Y-%m') AS month, count(*) AS lines,
  CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS fee_total,
  CAST(coalesce(sum(fee) FILTER (WHERE source = 'flat'), 0) AS DECIMAL(18,2)) AS flat_total,
  CAST(coalesce(sum(fee) FILTER (WHERE source = 'actual'), 0) AS DECIMAL(18,2)) AS actual_total,
  CAST(coalesce(sum(fee) FILTER (WHERE source = 'estimate'), 0) AS DECIMAL(18,2)) AS estimate_total
FROM priced GROUP BY ALL
