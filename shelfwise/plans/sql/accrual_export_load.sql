-- needs: stored_accruals
SELECT * FROM stored_accruals
