-- needs: daily_costs_fortnight
SELECT * FROM daily_costs
