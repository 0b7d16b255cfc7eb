own_rows AS (
  SELECT snapshot_date, tier, trim(channel) AS channel,
    regexp_replace(regexp_replace(barcode, '[\s"]', '', 'g'), '^OZN', '') AS product_id,
    CAST(coalesce(units, 0) AS BIGINT) AS units
  FROM own_stock
)
