brackets AS (
  SELECT position, low, high, CAST(fee AS DECIMAL(18,4)) AS fee FROM tariff_rules WHERE rule_kind = 'volume'
),
last_bracket AS (SELECT position, fee FROM brackets ORDER BY position DESC LIMIT 1)
