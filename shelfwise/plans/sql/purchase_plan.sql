-- needs: plan_week
SELECT report_date, product_id, velocity, peak_28, fbo_available, fbo_inbound, overseas, express, fast, slow, local, purchased, cover_1, cover_2, cover_3, cover_4, cover_5, cover_6, cover_7, cover_8, promotable, purchase, cover_after, stock_value FROM plan_week
