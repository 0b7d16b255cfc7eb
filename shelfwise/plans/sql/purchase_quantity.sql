-- needs: plan_target
SELECT product_id, overseas_buffer, cover_gap, transit_buffer, purchase FROM plan_target
