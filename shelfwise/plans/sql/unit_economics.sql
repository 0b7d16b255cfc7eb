-- needs: profit_rows
SELECT day, product_id, CAST(selling_cost AS DECIMAL(18,2)) AS selling_cost, CAST(gross AS DECIMAL(18,2)) AS gross, CAST(template_cost AS DECIMAL(18,2)) AS template_cost, CAST(search_cost AS DECIMAL(18,2)) AS search_cost, CAST(profit AS DECIMAL(18,2)) AS profit FROM profit_rows
