-- needs: live_lines, volumes, brackets, multipliers, shipment_fees
est_lines AS (
  SELECT l.*, CASE WHEN v.litres IS NULL OR v.litres = 0 THEN CAST(1 AS DECIMAL(18,2)) WHEN v.litres < 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE v.litres END AS lt
  FROM live_lines l LEFT JOIN volumes v USING (product_id)
  WHERE l.day BETWEEN DATE '2025-08-25' AND DATE '2025-09-07'
),
est_hit AS (SELECT lt, min(b.position) AS position FROM (SELECT DISTINCT lt FROM est_lines) x JOIN brackets b ON lt >= b.low - 1e-9 AND lt <= b.high + 1e-9 GROUP BY lt),
estimates AS (
  SELECT e.*, CASE WHEN e.day >= DATE '2025-09-01' THEN 'new' ELSE 'old' END AS rule,
    CAST(CASE WHEN e.day >= DATE '2025-09-01' THEN coalesce(b.fee, (SELECT fee FROM last_bracket))
         ELSE 46 + 10 * greatest(0, ceil(e.lt - 1)) END AS DECIMAL(18,4)) AS base,
    m.coefficient, m.percent
  FROM est_lines e LEFT JOIN est_hit h USING (lt) LEFT JOIN brackets b ON b.position = h.position
  LEFT JOIN multipliers m ON m.day = e.day
),
estimated AS (
  SELECT *, CAST(CASE WHEN coefficient IS NOT NULL THEN round(base * CAST(coefficient AS DECIMAL(12,6)) + amount * CAST(percent AS DECIMAL(12,6)) * CAST(0.01 AS DECIMAL(3,2)), 2) END AS DECIMAL(18,2)) AS estimate
  FROM estimates
),
priced AS (
  SELECT e.*, CAST(CASE WHEN coalesce(p.light_small, false) THEN e.units * 11
                   WHEN coalesce(f.actual_fee, 0) > 0 THEN f.actual_fee ELSE e.estimate END AS DECIMAL(18,2)) AS fee,
    CASE WHEN coalesce(p.light_small, false) THEN 'flat' WHEN coalesce(f.actual_fee, 0) > 0 THEN 'actual' ELSE 'estimate' END AS source,
    f.actual_fee AS shipment_fee
  FROM estimated e LEFT JOIN products p USING (product_id) LEFT JOIN shipment_fees f USING (shipment_id)
)
