-- needs: plan_target
SELECT product_id, stock_value FROM plan_target
