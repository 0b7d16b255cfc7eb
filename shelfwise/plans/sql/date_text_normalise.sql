WITH r AS (SELECT DISTINCT raw FROM (
    SELECT date AS raw FROM template_ad_rows UNION SELECT accrual_date FROM accrual_lines
    UNION SELECT accepted_date FROM accrual_lines UNION SELECT CAST(day_ms AS VARCHAR) FROM delivery_hours) WHERE raw IS NOT NULL),
t AS (SELECT raw, trim(raw) AS t FROM r),
p AS (SELECT raw, t,
  regexp_extract(t, '([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})', ['y', 'm', 'd']) AS ymd,
  regexp_extract(t, '^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$', ['d', 'm', 'y']) AS dmy FROM t)
SELECT raw, CASE
  WHEN ymd.y <> '' THEN TRY_CAST(try_strptime(ymd.y || '-' || lpad(ymd.m, 2, '0') || '-' || lpad(ymd.d, 2, '0'), '%Y-%m-%d') AS DATE)
  WHEN dmy.y <> '' THEN TRY_CAST(try_strptime(dmy.y || '-' || dmy.m || '-' || dmy.d, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(t, '[0-9]{1,18}') AND CAST(t AS BIGINT) >= 1000000000000 THEN CAST(epoch_ms(CAST(t AS BIGINT) + 8 * 3600 * 1000) AS DATE)
  WHEN regexp_full_match(t, '[0-9]{1,18}') AND CAST(t AS BIGINT) >= 1000000000 THEN CAST(epoch_ms((CAST(t AS BIGINT) + 8 * 3600) * 1000) AS DATE)
  END AS day
FROM p
