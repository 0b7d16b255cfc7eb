volumes AS (
  SELECT product_id, offer_id,
    CAST((CAST((sign(CAST(CAST((CAST(coalesce(depth_mm, 0) AS HUGEINT) * coalesce(width_mm, 0) * coalesce(height_mm, 0)) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((1000000) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((CAST(coalesce(depth_mm, 0) AS HUGEINT) * coalesce(width_mm, 0) * coalesce(height_mm, 0)) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((1000000) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((1000000) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS DECIMAL(18,2)) AS litres
  FROM products
)
