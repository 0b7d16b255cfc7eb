-- needs: warehouse_stock
SELECT * FROM warehouse_stock
