template_filled AS (
  SELECT *, date_from + CAST(CASE WHEN rn0 < r * (q + 1) THEN rn0 // (q + 1) ELSE r + (rn0 - r * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fday
  FROM (SELECT *, n // dd AS q, n % dd AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY position) - 1 AS rn0,
      count(*) OVER (PARTITION BY report_id) AS n, date_diff('day', date_from, date_to) + 1 AS dd
    FROM template_ad_rows)) WHERE date IS NULL
),
template_days AS (
  SELECT * EXCLUDE (rn0, n, dd, q, r, fday), fday AS day FROM template_filled
  UNION ALL BY NAME
  SELECT *, coalesce(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN TRY_CAST(try_strptime(trim(date), '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN TRY_CAST(try_strptime(trim(date), '%Y/%m/%d') AS DATE) END) AS day FROM template_ad_rows WHERE date IS NOT NULL
),
template_loaded AS (
  SELECT t.campaign_id, t.day, t.sku, coalesce(t.title, t.search_query) AS name, c.title AS campaign_title, c.state,
    coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.views, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.views, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.views, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS views, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.clicks, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.clicks, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.clicks, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS clicks, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.orders, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.orders, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.orders, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS orders, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.orders_money, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.orders_money, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.orders_money, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS orders_money, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.money_spent, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.money_spent, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.money_spent, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS money_spent, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.models, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.models, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.models, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS models, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(t.models_money, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(t.models_money, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(t.models_money, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0) AS models_money, t.report_id
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id, day, sku ORDER BY report_id DESC, position DESC) AS rk
                       FROM template_days WHERE sku IS NOT NULL) WHERE rk = 1) t
  LEFT JOIN ad_campaigns c ON c.campaign_id = t.campaign_id
)
