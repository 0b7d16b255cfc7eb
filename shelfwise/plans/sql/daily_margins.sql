-- needs: profit_rows
SELECT day, product_id, CAST(total_goods_cost AS DECIMAL(18,2)) AS total_goods_cost, CAST(total_selling_cost AS DECIMAL(18,2)) AS total_selling_cost, CAST(total_template_cost AS DECIMAL(18,2)) AS total_template_cost, CAST(total_search_cost AS DECIMAL(18,2)) AS total_search_cost, CAST(total_profit AS DECIMAL(18,2)) AS total_profit, CAST(payout AS DECIMAL(18,2)) AS payout, CAST(gross_margin AS DECIMAL(18,4)) AS gross_margin, CAST(net_margin AS DECIMAL(18,4)) AS net_margin, implied_stock FROM profit_rows
