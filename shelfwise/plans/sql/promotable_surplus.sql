-- needs: plan_target
SELECT product_id, promotable FROM plan_target
