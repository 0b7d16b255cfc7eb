WITH c AS (
SELECT 'order_id' AS column_name,
    count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id) <> '') AS non_blank,
    count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id) <> '' AND regexp_full_match(trim(order_id), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id) <> '' AND lower(trim(order_id)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'shipment_id' AS column_name,
    count(*) FILTER (WHERE shipment_id IS NOT NULL AND trim(shipment_id) <> '') AS non_blank,
    count(*) FILTER (WHERE shipment_id IS NOT NULL AND trim(shipment_id) <> '' AND regexp_full_match(trim(shipment_id), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE shipment_id IS NOT NULL AND trim(shipment_id) <> '' AND lower(trim(shipment_id)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'ordered_at' AS column_name,
    count(*) FILTER (WHERE ordered_at IS NOT NULL AND trim(ordered_at) <> '') AS non_blank,
    count(*) FILTER (WHERE ordered_at IS NOT NULL AND trim(ordered_at) <> '' AND regexp_full_match(trim(ordered_at), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE ordered_at IS NOT NULL AND trim(ordered_at) <> '' AND lower(trim(ordered_at)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'shipped_at' AS column_name,
    count(*) FILTER (WHERE shipped_at IS NOT NULL AND trim(shipped_at) <> '') AS non_blank,
    count(*) FILTER (WHERE shipped_at IS NOT NULL AND trim(shipped_at) <> '' AND regexp_full_match(trim(shipped_at), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE shipped_at IS NOT NULL AND trim(shipped_at) <> '' AND lower(trim(shipped_at)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'offer_id' AS column_name,
    count(*) FILTER (WHERE offer_id IS NOT NULL AND trim(offer_id) <> '') AS non_blank,
    count(*) FILTER (WHERE offer_id IS NOT NULL AND trim(offer_id) <> '' AND regexp_full_match(trim(offer_id), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE offer_id IS NOT NULL AND trim(offer_id) <> '' AND lower(trim(offer_id)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'product_id' AS column_name,
    count(*) FILTER (WHERE product_id IS NOT NULL AND trim(product_id) <> '') AS non_blank,
    count(*) FILTER (WHERE product_id IS NOT NULL AND trim(product_id) <> '' AND regexp_full_match(trim(product_id), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE product_id IS NOT NULL AND trim(product_id) <> '' AND lower(trim(product_id)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'product_name' AS column_name,
    count(*) FILTER (WHERE product_name IS NOT NULL AND trim(product_name) <> '') AS non_blank,
    count(*) FILTER (WHERE product_name IS NOT NULL AND trim(product_name) <> '' AND regexp_full_match(trim(product_name), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE product_name IS NOT NULL AND trim(product_name) <> '' AND lower(trim(product_name)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'status' AS column_name,
    count(*) FILTER (WHERE status IS NOT NULL AND trim(status) <> '') AS non_blank,
    count(*) FILTER (WHERE status IS NOT NULL AND trim(status) <> '' AND regexp_full_match(trim(status), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE status IS NOT NULL AND trim(status) <> '' AND lower(trim(status)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'units' AS column_name,
    count(*) FILTER (WHERE units IS NOT NULL AND trim(units) <> '') AS non_blank,
    count(*) FILTER (WHERE units IS NOT NULL AND trim(units) <> '' AND regexp_full_match(trim(units), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE units IS NOT NULL AND trim(units) <> '' AND lower(trim(units)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'unit_price' AS column_name,
    count(*) FILTER (WHERE unit_price IS NOT NULL AND trim(unit_price) <> '') AS non_blank,
    count(*) FILTER (WHERE unit_price IS NOT NULL AND trim(unit_price) <> '' AND regexp_full_match(trim(unit_price), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE unit_price IS NOT NULL AND trim(unit_price) <> '' AND lower(trim(unit_price)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'amount' AS column_name,
    count(*) FILTER (WHERE amount IS NOT NULL AND trim(amount) <> '') AS non_blank,
    count(*) FILTER (WHERE amount IS NOT NULL AND trim(amount) <> '' AND regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE amount IS NOT NULL AND trim(amount) <> '' AND lower(trim(amount)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines
  UNION ALL SELECT 'cluster' AS column_name,
    count(*) FILTER (WHERE cluster IS NOT NULL AND trim(cluster) <> '') AS non_blank,
    count(*) FILTER (WHERE cluster IS NOT NULL AND trim(cluster) <> '' AND regexp_full_match(trim(cluster), '-?[0-9]+(\.[0-9]+)?')) AS numeric,
    count(*) FILTER (WHERE cluster IS NOT NULL AND trim(cluster) <> '' AND lower(trim(cluster)) IN ('true', 'false', 'yes', 'no', '1', '0')) AS booleans
  FROM order_lines)
SELECT column_name, non_blank, numeric,
  CASE WHEN non_blank > 0 AND numeric = non_blank THEN 'number' WHEN non_blank > 0 AND booleans = non_blank THEN 'boolean' ELSE 'string' END AS inferred
FROM c
