-- needs: daily_costs_week, ad_rollup_week, plan_week
profit_base AS (
  SELECT p.category, p.name, p.offer_id, p.product_id, CAST(d.range AS DATE) AS day,
    CAST(coalesce(p.list_price, 0) AS DECIMAL(18,2)) AS list_price, coalesce(p.landed_cost, 0) AS landed_raw,
    CAST(coalesce(p.commission_rate, 0) AS DECIMAL(12,6)) AS commission, coalesce(p.fixed_fee, 0) AS fixed_fee,
    coalesce(dc.units, 0) AS units, coalesce(dc.amount, 0) AS amount, coalesce(dc.avg_price, 0) AS avg_price,
    coalesce(dc.avg_logistics, 0) AS avg_logistics,
    coalesce(r.mb_money_spent, 0) AS template_spend, coalesce(r.op_money_spent, 0) + coalesce(r.op_money_spent_cpc, 0) AS search_spend,
    coalesce(r.mb_orders, 0) AS mb_orders, coalesce(r.mb_models, 0) AS mb_models, coalesce(r.op_orders, 0) AS op_orders,
    coalesce(pw.cover_3, 0) AS cover_3, coalesce(pw.cover_4, 0) AS cover_4, coalesce(pw.velocity, 0) AS plan_velocity
  FROM products p CROSS JOIN range(DATE '2025-09-24', DATE '2025-10-01', INTERVAL 1 DAY) d
  LEFT JOIN daily_costs dc ON dc.day = CAST(d.range AS DATE) AND dc.product_id = p.product_id
  LEFT JOIN ad_rollup r ON r.day = CAST(d.range AS DATE) AND r.product_id = p.product_id
  LEFT JOIN plan_week pw ON pw.report_date = CAST(d.range AS DATE) AND pw.product_id = p.product_id
),
profit_ue AS (
  SELECT *, round(avg_price * commission + fixed_fee + avg_logistics, 2) AS selling_cost,
    CASE WHEN units > 0 THEN (CAST((sign(CAST(CAST((template_spend) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((template_spend) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) ELSE 0 END AS template_cost,
    CASE WHEN units > 0 THEN (CAST((sign(CAST(CAST((search_spend) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((search_spend) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) ELSE 0 END AS search_cost
  FROM profit_base
),
profit_g AS (SELECT *, round(avg_price - landed_raw - selling_cost, 2) AS gross FROM profit_ue),
profit_p AS (SELECT *, round(gross - template_cost - search_cost, 2) AS profit,
    CAST(floor(mb_orders) + floor(mb_models) AS BIGINT) AS template_units, CAST(floor(op_orders) AS BIGINT) AS search_units FROM profit_g),
profit_t AS (
  SELECT *, units - template_units - search_units AS organic_units,
    round(landed_raw * units, 2) AS total_goods_cost, round(selling_cost * units, 2) AS total_selling_cost,
    round(template_cost * units, 2) AS total_template_cost, round(search_cost * units, 2) AS total_search_cost,
    round(profit * units, 2) AS total_profit
  FROM profit_p
),
profit_rows AS (
  SELECT *,
    round(amount - total_selling_cost - total_template_cost - total_search_cost, 2) AS payout,
    CASE WHEN units > 0 THEN (CAST((sign(CAST(CAST((template_units * 100) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((template_units * 100) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) ELSE 0 END AS template_share,
    CASE WHEN units > 0 THEN (CAST((sign(CAST(CAST((search_units * 100) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((search_units * 100) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) ELSE 0 END AS search_share,
    CASE WHEN units > 0 THEN (CAST((sign(CAST(CAST((organic_units * 100) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((organic_units * 100) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 + abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((units) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) ELSE 0 END AS organic_share,
    CASE WHEN avg_price > 0 THEN (CAST((sign(CAST(CAST((gross) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((avg_price) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((gross) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10000 + abs(CAST(CAST((avg_price) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((avg_price) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))) ELSE 0 END AS gross_margin,
    CASE WHEN amount > 0 THEN (CAST((sign(CAST(CAST((total_profit) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * sign(CAST(CAST((amount) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(CAST((total_profit) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10000 + abs(CAST(CAST((amount) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST((amount) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))) ELSE 0 END AS net_margin,
    CAST(cover_4 * plan_velocity AS BIGINT) AS implied_stock
  FROM profit_t
)
