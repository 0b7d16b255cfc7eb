-- needs: sheet_hours
multipliers AS (
  SELECT h.day, h.hours, CAST(least(greatest(h.hours, 29), 61) AS BIGINT) AS clamped_hours, r.coefficient, r.percent
  FROM sheet_hours h LEFT JOIN tariff_rules r ON r.rule_kind = 'hours' AND CAST(r.low AS BIGINT) = least(greatest(h.hours, 29), 61)
)
