-- needs: order_facts
WITH t AS (SELECT CAST(range AS DATE) AS target_date FROM range(DATE '2025-09-01', DATE '2025-10-01', INTERVAL 1 DAY)),
d AS (SELECT product_id, day, sum(units) AS u FROM order_facts WHERE day BETWEEN DATE '2025-06-03' AND DATE '2025-09-30' GROUP BY ALL),
s AS (
  SELECT target_date, product_id,
    CAST(coalesce(sum(CASE WHEN day > target_date - 7 THEN u END), 0) AS BIGINT) AS sum_7,
    CAST(coalesce(sum(CASE WHEN day > target_date - 14 THEN u END), 0) AS BIGINT) AS sum_14,
    CAST(coalesce(sum(CASE WHEN day > target_date - 28 THEN u END), 0) AS BIGINT) AS sum_28,
    CAST(coalesce(sum(CASE WHEN day > target_date - 60 THEN u END), 0) AS BIGINT) AS sum_60,
    CAST(coalesce(sum(u), 0) AS BIGINT) AS sum_90,
    CAST(coalesce(max(CASE WHEN day > target_date - 28 THEN u END), 0) AS BIGINT) AS peak_28
  FROM t JOIN d ON d.day BETWEEN t.target_date - 89 AND t.target_date GROUP BY ALL),
r AS (SELECT *, list_reverse_sort([sum_7 / 7.0, sum_14 / 14.0, sum_28 / 28.0, sum_60 / 60.0, sum_90 / 90.0]) AS rates FROM s)
SELECT target_date, product_id, sum_7, sum_14, sum_28, sum_60, sum_90,
  CASE WHEN rates[1] + rates[2] + rates[3] > 0 THEN CAST(floor(rates[1] * rates[1] / (rates[1] + rates[2] + rates[3])) + floor(rates[2] * rates[2] / (rates[1] + rates[2] + rates[3])) + floor(rates[3] * rates[3] / (rates[1] + rates[2] + rates[3])) AS BIGINT) ELSE 0 END AS velocity,
  peak_28
FROM r
