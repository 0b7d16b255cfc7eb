WITH r AS (SELECT DISTINCT raw FROM (SELECT money_spent AS raw FROM search_ad_rows UNION SELECT orders_money FROM search_ad_rows
  UNION SELECT money_spent FROM template_ad_rows UNION SELECT orders_money FROM template_ad_rows) WHERE raw IS NOT NULL),
c AS (SELECT raw, regexp_replace(raw, '[^0-9,.\-]', '', 'g') AS c FROM r),
v AS (SELECT raw, TRY_CAST(CASE WHEN regexp_matches(c, ',[^.]*$') THEN replace(replace(c, '.', ''), ',', '.') ELSE replace(c, ',', '') END AS DECIMAL(30,6)) AS v,
        regexp_replace(raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') IN ('', '-', '—', 'NaN', 'None', 'null') AS empty FROM c)
SELECT raw, CAST(coalesce(CASE WHEN empty THEN 0 END, v, 0) AS DOUBLE) AS value, (NOT empty AND v IS NULL) AS failed FROM v
