-- needs: template_loaded
SELECT campaign_id, day, sku, name, campaign_title, state, CAST(views AS DOUBLE) AS views, CAST(clicks AS DOUBLE) AS clicks, CAST(orders AS DOUBLE) AS orders, CAST(orders_money AS DOUBLE) AS orders_money, CAST(money_spent AS DOUBLE) AS money_spent, CAST(models AS DOUBLE) AS models, CAST(models_money AS DOUBLE) AS models_money, report_id FROM template_loaded
