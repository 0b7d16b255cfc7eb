-- needs: ad_rollup_month
SELECT day, product_id, CAST(op_orders AS DOUBLE) AS op_orders, CAST(op_orders_money AS DOUBLE) AS op_orders_money, CAST(op_money_spent AS DOUBLE) AS op_money_spent, CAST(op_orders_cpc AS DOUBLE) AS op_orders_cpc, CAST(op_orders_money_cpc AS DOUBLE) AS op_orders_money_cpc, CAST(op_money_spent_cpc AS DOUBLE) AS op_money_spent_cpc, CAST(mb_orders AS DOUBLE) AS mb_orders, CAST(mb_models AS DOUBLE) AS mb_models, CAST(mb_orders_money AS DOUBLE) AS mb_orders_money, CAST(mb_models_money AS DOUBLE) AS mb_models_money, CAST(mb_money_spent AS DOUBLE) AS mb_money_spent FROM ad_rollup
