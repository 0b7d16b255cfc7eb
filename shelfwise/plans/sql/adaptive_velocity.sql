-- needs: demand_target
SELECT product_id, velocity, velocity_exact FROM demand_target
