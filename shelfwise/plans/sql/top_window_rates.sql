-- needs: demand_target
SELECT product_id, top_rates FROM demand_target
