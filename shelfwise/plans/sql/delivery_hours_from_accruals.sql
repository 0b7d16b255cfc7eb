-- needs: stored_accruals
SELECT day, CAST(round_even(avg(CAST(delivery_hours AS DECIMAL(18,6))), 0) AS BIGINT) AS hours, count(*) AS charges
FROM (SELECT delivery_hours, coalesce(
        CASE WHEN regexp_full_match(trim(accepted_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(accepted_date), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(trim(accepted_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(trim(accepted_date), '%d.%m.%Y') AS DATE) END) AS day
      FROM stored_accruals WHERE trim(charge_type) = 'Доставка покупателю' AND delivery_hours > 0 AND NOT isnan(delivery_hours))
WHERE day IS NOT NULL GROUP BY day
