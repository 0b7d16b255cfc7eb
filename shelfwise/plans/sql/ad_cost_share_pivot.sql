-- needs: order_facts, search_loaded, template_loaded
WITH feeds AS (
  SELECT product_id, day, coalesce(units, 0) AS units, coalesce(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END, 0) AS revenue, 0 AS search_spend, 0 AS template_spend
  FROM order_facts WHERE coalesce(trim(status), '') <> '已取消'
  UNION ALL SELECT sku, day, 0, 0, money_spent + money_spent_cpc, 0 FROM search_loaded
  UNION ALL SELECT sku, day, 0, 0, 0, money_spent FROM template_loaded WHERE campaign_id IS DISTINCT FROM 5000000001),
rows AS (
  SELECT coalesce(p.category, '') AS category, coalesce(regexp_replace(f.product_id, '\.0$', ''), '') AS product_id, strftime(f.day, '%Y-%m') AS month, f.*  EXCLUDE (product_id, day)
  FROM feeds f LEFT JOIN products p ON p.product_id = regexp_replace(f.product_id, '\.0$', '') WHERE f.day IS NOT NULL),
sums AS (
  SELECT CAST(2 - grouping(product_id) - grouping(category) AS INTEGER) AS level, category, product_id, month, CAST(sum(units) AS BIGINT) AS units,
    CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(search_spend) AS DOUBLE) AS search_spend, CAST(sum(template_spend) AS DOUBLE) AS template_spend
  FROM rows GROUP BY GROUPING SETS ((category, product_id, month), (category, month), (month)))
SELECT *, search_spend + template_spend AS ad_spend,
  CASE WHEN revenue = 0 THEN 0 ELSE (search_spend + template_spend) / CAST(revenue AS DOUBLE) END AS ad_share,
  CASE WHEN units = 0 THEN 0 ELSE (search_spend + template_spend) / units END AS unit_ad_cost
FROM sums
