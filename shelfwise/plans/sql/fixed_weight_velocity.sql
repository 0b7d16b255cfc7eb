-- needs: demand_target
SELECT product_id, 0.4 * sum_7 / 7.0 + 0.3 * sum_14 / 14.0 + 0.15 * sum_28 / 28.0 + 0.1 * sum_60 / 60.0 + 0.05 * sum_90 / 90.0 AS velocity
FROM demand_target
