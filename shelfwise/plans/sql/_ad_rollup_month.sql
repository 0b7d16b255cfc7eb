-- needs: search_loaded, template_loaded
ad_rollup AS (
  SELECT coalesce(s.day, t.day) AS day, coalesce(s.product_id, t.product_id) AS product_id,
    coalesce(op_orders, 0) AS op_orders, coalesce(op_orders_money, 0) AS op_orders_money, coalesce(op_money_spent, 0) AS op_money_spent,
    coalesce(op_orders_cpc, 0) AS op_orders_cpc, coalesce(op_orders_money_cpc, 0) AS op_orders_money_cpc, coalesce(op_money_spent_cpc, 0) AS op_money_spent_cpc,
    coalesce(mb_orders, 0) AS mb_orders, coalesce(mb_models, 0) AS mb_models, coalesce(mb_orders_money, 0) AS mb_orders_money,
    coalesce(mb_models_money, 0) AS mb_models_money, coalesce(mb_money_spent, 0) AS mb_money_spent
  FROM (SELECT day, sku AS product_id, sum(orders) AS op_orders, sum(orders_money) AS op_orders_money, sum(money_spent) AS op_money_spent,
          sum(orders_cpc) AS op_orders_cpc, sum(orders_money_cpc) AS op_orders_money_cpc, sum(money_spent_cpc) AS op_money_spent_cpc
        FROM search_loaded WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' GROUP BY ALL) s
  FULL OUTER JOIN
       (SELECT day, sku AS product_id, sum(orders) AS mb_orders, sum(models) AS mb_models, sum(orders_money) AS mb_orders_money,
          sum(models_money) AS mb_models_money, sum(money_spent) AS mb_money_spent
        FROM template_loaded WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' AND (campaign_id IS NULL OR campaign_id <> 5000000001) GROUP BY ALL) t
  ON s.day = t.day AND s.product_id = t.product_id
)
