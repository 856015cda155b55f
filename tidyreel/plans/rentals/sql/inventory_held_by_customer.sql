SELECT inventory_id, first(customer_id ORDER BY rental_date DESC, rental_id DESC) AS customer_id
FROM inventory
LEFT JOIN (FROM rental WHERE return_date IS NULL) USING (inventory_id)
GROUP BY inventory_id
