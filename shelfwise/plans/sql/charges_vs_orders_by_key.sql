-- needs: stored_accruals, order_facts
WITH l AS (SELECT accrual_day AS day, (CASE WHEN regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') = '' THEN NULL WHEN (CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END) = floor((CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END)) THEN CAST(CAST(abs((CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END)) AS DECIMAL(38,0)) AS VARCHAR) ELSE regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') END) AS product_id, CAST(sum(coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(total, '[^0-9,.\-]', '', 'g'), ',[^.]*$') THEN replace(replace(regexp_replace(total, '[^0-9,.\-]', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(total, '[^0-9,.\-]', '', 'g'), ',', '') END AS DECIMAL(30,6)), 0)) AS DOUBLE) AS charges
           FROM stored_accruals WHERE accrual_day IS NOT NULL AND (CASE WHEN regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') = '' THEN NULL WHEN (CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END) = floor((CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END)) THEN CAST(CAST(abs((CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END)) AS DECIMAL(38,0)) AS VARCHAR) ELSE regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') END) IS NOT NULL GROUP BY ALL),
r AS (SELECT day, (CASE WHEN regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') = '' THEN NULL WHEN (CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END) = floor((CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END)) THEN CAST(CAST(abs((CASE WHEN regexp_full_match(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') AS DECIMAL(38,6)) END)) AS DECIMAL(38,0)) AS VARCHAR) ELSE regexp_replace(replace(trim(replace(product_id, chr(160), '')), '"', ''), '^OZN', '') END) AS product_id, CAST(coalesce(sum(units), 0) AS BIGINT) AS units FROM order_facts GROUP BY ALL)
SELECT l.day, l.product_id, l.charges, r.units FROM l JOIN r USING (day, product_id)
