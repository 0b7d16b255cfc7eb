WITH r AS (SELECT DISTINCT raw FROM (SELECT logistics_fee AS raw FROM accrual_lines UNION SELECT total FROM accrual_lines) WHERE raw IS NOT NULL),
v AS (SELECT raw, coalesce(TRY_CAST(replace(nullif(regexp_extract(replace(trim(raw), ' ', ''), '([0-9]+([.,][0-9]+)?)', 1), ''), ',', '.') AS DECIMAL(30,6)), 0) AS v FROM r)
SELECT raw, CAST(v AS DOUBLE) AS value, CAST(round_even(v, 0) AS BIGINT) AS int_value FROM v
