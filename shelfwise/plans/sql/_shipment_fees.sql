-- needs: stored_accruals
shipment_fees AS (
  SELECT shipment_id, CAST(round(sum(abs(coalesce(TRY_CAST(replace(nullif(regexp_extract(replace(trim(logistics_fee), ' ', ''), '([0-9]+([.,][0-9]+)?)', 1), ''), ',', '.') AS DECIMAL(30,6)), 0))), 2) AS DECIMAL(18,2)) AS actual_fee, count(*) AS charges
  FROM stored_accruals WHERE charge_type = 'Доставка покупателю' GROUP BY shipment_id
)
