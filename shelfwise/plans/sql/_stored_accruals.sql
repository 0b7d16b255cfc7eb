stored_accruals AS (
  SELECT batch_id, row_no, accrual_date, charge_type, shipment_id, product_id, item_name, total, accepted_date, logistics_fee, delivery_hours, CASE WHEN regexp_full_match(trim(accrual_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(accrual_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(accrual_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN TRY_CAST(try_strptime(trim(accrual_date), '%d.%m.%Y') AS DATE) END AS accrual_day FROM (
    SELECT *, row_number() OVER (
      PARTITION BY coalesce(accrual_date, ''), coalesce(charge_type, ''), coalesce(shipment_id, ''), coalesce(product_id, ''), coalesce(item_name, ''), coalesce(total, '')
      ORDER BY batch_id, row_no) AS rn
    FROM accrual_lines) WHERE rn = 1
)
