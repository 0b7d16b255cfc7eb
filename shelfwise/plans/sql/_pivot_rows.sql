-- needs: order_facts
pivot_rows AS (
  SELECT order_id, shipment_id, ordered_at, offer_id, coalesce(upper(trim(cluster)), '') AS cluster, coalesce(trim(status), '') AS status,
    strftime(day, '%Y-%m') AS month,
    coalesce(CASE WHEN amount IS NULL OR trim(amount) = '' THEN 0
                  WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(30,6)) END, 0) AS amount,
    CAST(units AS BIGINT) AS units
  FROM order_facts
)
