-- needs: priced_fortnight
SELECT p.order_id, p.shipment_id, p.ordered_at, p.offer_id, h.hours,
  CAST(CASE WHEN coalesce(v.litres, 0) = 0 THEN 1 ELSE v.litres END AS DECIMAL(18,2)) AS litres,
  CAST(coalesce(p.shipment_fee, 0) AS DECIMAL(18,2)) AS actual_fee
FROM priced p LEFT JOIN sheet_hours h ON h.day = p.day LEFT JOIN volumes v ON v.product_id = p.product_id
