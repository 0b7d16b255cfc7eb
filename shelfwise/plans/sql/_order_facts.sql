-- needs: stored_orders
order_facts AS (
  SELECT * REPLACE (
      regexp_replace(product_id, '\.0$', '') AS product_id,
      CASE WHEN units IS NULL OR trim(units) = '' THEN 0
           WHEN regexp_full_match(replace(trim(units), ',', ''), '-?[0-9]{1,18}') THEN CAST(replace(trim(units), ',', '') AS BIGINT)
      END AS units),
    CAST(try_strptime(ordered_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM stored_orders
  WHERE regexp_full_match(ordered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ordered_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
