-- needs: search_loaded
SELECT day, sku, CASE WHEN orders_money IS NULL OR orders_money = 0 THEN 0.0 ELSE CAST(money_spent AS DOUBLE) / CAST(orders_money AS DOUBLE) END AS ratio
FROM search_loaded
