WITH r AS (SELECT DISTINCT raw FROM (SELECT money_spent AS raw FROM search_ad_rows UNION SELECT orders_money FROM search_ad_rows
  UNION SELECT money_spent FROM template_ad_rows UNION SELECT orders_money FROM template_ad_rows) WHERE raw IS NOT NULL),
t AS (SELECT raw, replace(replace(raw, ' ', ''), ',', '.') AS t FROM r)
SELECT raw, CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END AS value FROM t
