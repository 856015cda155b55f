SELECT film_id, store_id, inventory_id
FROM inventory
JOIN ${inventory_in_stock} USING (inventory_id)
WHERE NOT in_stock
