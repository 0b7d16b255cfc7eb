-- needs: priced_fortnight
SELECT order_id, shipment_id, ordered_at, offer_id, day, rule, base, estimate FROM estimated
