-- needs: plan_target
SELECT product_id, velocity, cover_1, cover_2, cover_3, cover_4, cover_5, cover_6, cover_7, cover_8 FROM plan_target
