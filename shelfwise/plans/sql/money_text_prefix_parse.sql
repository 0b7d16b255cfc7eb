WITH r AS (SELECT DISTINCT raw FROM (SELECT unit_price AS raw FROM order_lines UNION SELECT amount FROM order_lines) WHERE raw IS NOT NULL),
c AS (SELECT raw, regexp_replace(raw, '[ \x{00A0}]', '', 'g') AS c FROM r),
m AS (SELECT raw, CASE WHEN regexp_matches(c, ',[^.]*$') THEN replace(replace(c, '.', ''), ',', '.') ELSE replace(c, ',', '') END AS m FROM c)
SELECT raw, coalesce(TRY_CAST(nullif(regexp_extract(m, '^(-?[0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS value FROM m
