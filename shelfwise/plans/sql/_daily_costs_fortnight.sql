-- needs: priced_fortnight
daily_costs AS (
  SELECT day, product_id, CAST(units AS BIGINT) AS units, CAST(amount AS DECIMAL(18,2)) AS amount,
    CAST(CASE WHEN units > 0 THEN (CAST((sign(CAST(CAST((amount) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((amount) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) ELSE 0 END AS DECIMAL(18,2)) AS avg_price,
    CAST(logistics AS DECIMAL(18,2)) AS logistics,
    CAST(CASE WHEN logistics IS NULL THEN NULL WHEN units > 0 THEN (CAST((sign(CAST(CAST((logistics) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((logistics) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) ELSE 0 END AS DECIMAL(18,2)) AS avg_logistics
  FROM (SELECT day, product_id, coalesce(sum(units), 0) AS units, sum(amount) AS amount,
          CASE WHEN count(fee) = count(*) THEN sum(fee) END AS logistics FROM priced GROUP BY ALL)
)
