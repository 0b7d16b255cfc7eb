-- needs: demand_target
SELECT DATE '2025-09-30' AS target_date, product_id, sum_7, sum_14, sum_28, sum_60, sum_90, velocity, CAST(peak_28 AS BIGINT) AS peak_28
FROM demand_target
