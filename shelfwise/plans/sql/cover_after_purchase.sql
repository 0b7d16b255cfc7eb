-- needs: plan_target
SELECT product_id, cover_after FROM plan_target
