WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'rental_customer', 'address_id', address_id
    FROM rental_customer ANTI JOIN address USING (address_id)
    UNION ALL SELECT 'staff', 'address_id', address_id
    FROM staff ANTI JOIN address USING (address_id)
    UNION ALL SELECT 'staff', 'store_address_id', store_address_id
    FROM staff ANTI JOIN address ON store_address_id = address.address_id
    UNION ALL SELECT 'film_actor', 'film_id', film_id
    FROM film_actor ANTI JOIN film USING (film_id)
    UNION ALL SELECT 'inventory', 'film_id', film_id
    FROM inventory ANTI JOIN film USING (film_id)
    UNION ALL SELECT 'rental', 'inventory_id', inventory_id
    FROM rental ANTI JOIN inventory USING (inventory_id)
    UNION ALL SELECT 'rental', 'customer_id', customer_id
    FROM rental ANTI JOIN rental_customer USING (customer_id)
    UNION ALL SELECT 'rental', 'staff_id', staff_id
    FROM rental ANTI JOIN staff USING (staff_id)
    UNION ALL SELECT 'payment', 'customer_id', customer_id
    FROM payment ANTI JOIN rental_customer USING (customer_id)
    UNION ALL SELECT 'payment', 'staff_id', staff_id
    FROM payment ANTI JOIN staff USING (staff_id)
    UNION ALL SELECT 'payment', 'rental_id', rental_id
    FROM payment ANTI JOIN rental USING (rental_id)
)
SELECT *, count(*) AS violation_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
