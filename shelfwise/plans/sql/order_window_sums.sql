-- needs: order_facts
SELECT upper(trim(offer_id)) AS offer_id,
  CAST(coalesce(sum(CASE WHEN day > DATE '2025-07-31' - 7 THEN units END), 0) AS BIGINT) AS sum_7,
  CAST(coalesce(sum(CASE WHEN day > DATE '2025-07-31' - 14 THEN units END), 0) AS BIGINT) AS sum_14,
  CAST(coalesce(sum(CASE WHEN day > DATE '2025-07-31' - 28 THEN units END), 0) AS BIGINT) AS sum_28,
  CAST(coalesce(sum(CASE WHEN day > DATE '2025-07-31' - 60 THEN units END), 0) AS BIGINT) AS sum_60,
  CAST(coalesce(sum(units), 0) AS BIGINT) AS sum_90
FROM order_facts WHERE day BETWEEN DATE '2025-07-31' - 89 AND DATE '2025-07-31'
GROUP BY 1
