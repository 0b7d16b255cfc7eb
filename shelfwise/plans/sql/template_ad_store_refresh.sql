-- needs: template_loaded
WITH last_rows AS (
  SELECT * FROM template_days WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_id, campaign_id, day, sku ORDER BY position DESC) = 1),
states AS (
  SELECT t.report_id, t.campaign_id, t.day, t.sku, struct_pack(name := coalesce(t.title, t.search_query), views := CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.views, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.views, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.views, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE),
    clicks := CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.clicks, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.clicks, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.clicks, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE),
    orders := CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.orders, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.orders, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.orders, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE),
    orders_money := CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.orders_money, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.orders_money, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.orders_money, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE),
    money_spent := CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.money_spent, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.money_spent, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.money_spent, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE),
    models := CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.models, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.models, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.models, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE),
    models_money := CAST(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.models_money, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.models_money, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.models_money, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS DOUBLE)) AS state
  FROM last_rows t),
steps AS (
  SELECT report_id, row_number() OVER per_key = 1 AS first, state IS DISTINCT FROM lag(state) OVER per_key AS changed
  FROM states WINDOW per_key AS (PARTITION BY campaign_id, day, sku ORDER BY report_id))
SELECT r.report_id, r.rows_read, count(*) FILTER (s.first) AS inserted, count(*) FILTER (NOT s.first) AS matched,
  count(*) FILTER (NOT s.first AND s.changed) AS modified
FROM (SELECT report_id, count(*) AS rows_read FROM template_ad_rows GROUP BY report_id) r LEFT JOIN steps s ON s.report_id = r.report_id
GROUP BY r.report_id, r.rows_read
