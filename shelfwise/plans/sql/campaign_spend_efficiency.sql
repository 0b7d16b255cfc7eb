-- needs: template_loaded
WITH a AS (SELECT campaign_id, count(DISTINCT day) AS days, sum(money_spent) AS spend, sum(orders_money) + sum(models_money) AS revenue,
             sum(orders) + sum(models) AS orders, sum(clicks) AS clicks, sum(views) AS views FROM template_loaded GROUP BY campaign_id)
SELECT a.campaign_id, c.title, c.state, a.days, CAST(spend AS DOUBLE) AS spend, CAST(revenue AS DOUBLE) AS revenue, CAST(orders AS DOUBLE) AS orders,
  CASE WHEN views > 0 THEN CAST(clicks AS DOUBLE) / CAST(views AS DOUBLE) ELSE 0.0 END AS ctr,
  CASE WHEN spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) ELSE 0.0 END AS roas
FROM a LEFT JOIN ad_campaigns c USING (campaign_id)
