WITH r AS (SELECT batch_id, row_no, CASE WHEN regexp_full_match(trim(accrual_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(accrual_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(accrual_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN TRY_CAST(try_strptime(trim(accrual_date), '%d.%m.%Y') AS DATE) END AS accrual_day, charge_type, shipment_id, total FROM accrual_lines),
k AS (SELECT * FROM r WHERE accrual_day BETWEEN DATE '2025-09-01' AND DATE '2025-09-07')
SELECT DISTINCT ON (batch_id, row_no) batch_id, row_no, accrual_day, charge_type, shipment_id, total
FROM k ORDER BY batch_id, row_no, accrual_day
