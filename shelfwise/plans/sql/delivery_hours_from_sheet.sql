-- needs: sheet_hours
SELECT day, hours, entries FROM sheet_hours
