-- needs: volumes
SELECT product_id, offer_id, litres FROM volumes
