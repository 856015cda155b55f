-- The payments whose rental and copy are known, with the copy's film and owning store.
SELECT payment.*, film_id, store_id
FROM payment
JOIN rental USING (rental_id)
JOIN inventory USING (inventory_id)
