-- needs: profit_rows
SELECT category, name, offer_id, product_id, day, list_price, CAST(landed_raw AS DECIMAL(18,2)) AS landed_cost, CAST(avg_price AS DECIMAL(18,2)) AS avg_price, CAST(selling_cost AS DECIMAL(18,2)) AS selling_cost, CAST(gross AS DECIMAL(18,2)) AS gross, CAST(template_cost AS DECIMAL(18,2)) AS template_cost, CAST(search_cost AS DECIMAL(18,2)) AS search_cost, CAST(profit AS DECIMAL(18,2)) AS profit, CAST(units AS BIGINT) AS units, template_units, search_units, CAST(organic_units AS BIGINT) AS organic_units, CAST(cover_3 AS BIGINT) AS cover_overseas, CAST(cover_4 AS BIGINT) AS cover_express, implied_stock, CAST(amount AS DECIMAL(18,2)) AS amount, CAST(total_goods_cost AS DECIMAL(18,2)) AS total_goods_cost, CAST(total_selling_cost AS DECIMAL(18,2)) AS total_selling_cost, CAST(total_template_cost AS DECIMAL(18,2)) AS total_template_cost, CAST(total_search_cost AS DECIMAL(18,2)) AS total_search_cost, CAST(total_profit AS DECIMAL(18,2)) AS total_profit, CAST(payout AS DECIMAL(18,2)) AS payout, CAST(organic_share AS DECIMAL(18,2)) AS organic_share, CAST(template_share AS DECIMAL(18,2)) AS template_share, CAST(search_share AS DECIMAL(18,2)) AS search_share, CAST(gross_margin AS DECIMAL(18,4)) AS gross_margin, CAST(net_margin AS DECIMAL(18,4)) AS net_margin FROM profit_rows
