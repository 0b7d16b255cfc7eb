-- needs: stored_accruals
SELECT accrual_date, charge_type, shipment_id, product_id, item_name, total, CASE WHEN regexp_full_match(trim(accepted_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(accepted_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(accepted_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN TRY_CAST(try_strptime(trim(accepted_date), '%d.%m.%Y') AS DATE) END AS accepted_day,
  CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(logistics_fee, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(logistics_fee, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(logistics_fee, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE) AS logistics_fee, delivery_hours
FROM stored_accruals
WHERE charge_type = 'Доставка покупателю' AND CASE WHEN regexp_full_match(trim(accepted_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(accepted_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(accepted_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN TRY_CAST(try_strptime(trim(accepted_date), '%d.%m.%Y') AS DATE) END BETWEEN DATE '2025-09-01' AND DATE '2025-09-07'
