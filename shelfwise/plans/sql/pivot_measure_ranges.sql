-- needs: pivot_rows
SELECT 'amount' AS measure, CAST(min(amount) AS DOUBLE) AS min_value, CAST(max(amount) AS DOUBLE) AS max_value FROM pivot_rows
UNION ALL SELECT 'units', CAST(min(units) AS DOUBLE), CAST(max(units) AS DOUBLE) FROM pivot_rows
