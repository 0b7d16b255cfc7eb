-- needs: multipliers
SELECT day, hours, clamped_hours, coefficient, percent FROM multipliers
