-- needs: shipment_fees
SELECT shipment_id, actual_fee, charges FROM shipment_fees
