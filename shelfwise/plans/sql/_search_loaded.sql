search_loaded AS (
  SELECT day, sku, offer_id, title, category, views, clicks, orders, orders_money, money_spent, money_spent_cpc, orders_cpc, orders_money_cpc, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY day, sku ORDER BY fetch_id DESC, money_spent DESC, orders_money DESC) AS rk FROM (
      SELECT fetch_id, day, sku, offer_id, title, category, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(views, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(views, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(views, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS views, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(clicks, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(clicks, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(clicks, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS clicks, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(orders, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(orders, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(orders, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS orders, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(orders_money, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(orders_money, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(orders_money, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS orders_money, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(money_spent, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(money_spent, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(money_spent, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS money_spent, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(money_spent_cpc, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(money_spent_cpc, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(money_spent_cpc, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS money_spent_cpc, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(orders_cpc, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(orders_cpc, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(orders_cpc, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS orders_cpc, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(orders_money_cpc, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(orders_money_cpc, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(orders_money_cpc, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS orders_money_cpc FROM search_ad_rows))
  WHERE rk = 1
)
