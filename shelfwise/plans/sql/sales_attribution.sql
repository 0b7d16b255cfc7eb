-- needs: profit_rows
SELECT day, product_id, CAST(units AS BIGINT) AS units, template_units, search_units, CAST(organic_units AS BIGINT) AS organic_units, CAST(template_share AS DECIMAL(18,2)) AS template_share, CAST(search_share AS DECIMAL(18,2)) AS search_share, CAST(organic_share AS DECIMAL(18,2)) AS organic_share FROM profit_rows
