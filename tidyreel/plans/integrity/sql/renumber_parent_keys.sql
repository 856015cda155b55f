WITH parents (parent, id, last_update) AS (
    SELECT 'address', address_id, last_update FROM address
    UNION ALL SELECT 'film', film_id, last_update FROM film
    UNION ALL SELECT 'inventory', inventory_id, last_update FROM inventory
    UNION ALL SELECT 'rental', rental_id, last_update FROM rental
    UNION ALL SELECT 'staff', staff_id, last_update FROM staff
), uses (table_name, column_name, row_id, parent, id) AS (
    SELECT parent, parent || '_id', id, parent, id FROM parents
    UNION ALL
    SELECT 'rental_customer', 'address_id', customer_id, 'address', address_id FROM rental_customer
    UNION ALL SELECT 'staff', 'address_id', staff_id, 'address', address_id FROM staff
    UNION ALL SELECT 'staff', 'store_address_id', staff_id, 'address', store_address_id FROM staff
    UNION ALL SELECT 'film_actor', 'film_id', actor_id, 'film', film_id FROM film_actor
    UNION ALL SELECT 'inventory', 'film_id', inventory_id, 'film', film_id FROM inventory
    UNION ALL SELECT 'rental', 'inventory_id', rental_id, 'inventory', inventory_id FROM rental
    UNION ALL SELECT 'rental', 'staff_id', rental_id, 'staff', staff_id FROM rental
    UNION ALL SELECT 'payment', 'staff_id', payment_id, 'staff', staff_id FROM payment
    UNION ALL SELECT 'payment', 'rental_id', payment_id, 'rental', rental_id FROM payment
), moves AS (
    SELECT parent, id, highest + row_number() OVER (PARTITION BY parent ORDER BY last_update, id) AS new_id
    FROM parents JOIN (SELECT parent, max(id) AS highest FROM uses GROUP BY ALL) USING (parent)
)
SELECT table_name, column_name, row_id, id AS old_id, new_id
FROM uses JOIN moves USING (parent, id)
WHERE NOT (parent = 'staff' AND id IN (SELECT staff_id FROM rental))
