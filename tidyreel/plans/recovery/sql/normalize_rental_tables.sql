WITH stores AS (
    FROM staff WHERE managed_store_id IS NOT NULL OR store_address_id IS NOT NULL
), ids (table_name, id) AS (
    SELECT DISTINCT 'actor', actor_id FROM film_actor
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'category', row_number() OVER () FROM ${film_categories} GROUP BY category
    UNION ALL SELECT 'city', row_number() OVER () FROM address GROUP BY country, city
    UNION ALL SELECT 'country', row_number() OVER () FROM address GROUP BY country
    UNION ALL SELECT 'customer', customer_id FROM rental_customer
    UNION ALL SELECT 'film', film_id FROM film
    UNION ALL SELECT 'film_actor', actor_id FROM film_actor WHERE film_id IS NOT NULL
    UNION ALL SELECT 'film_category', film_id FROM ${film_categories}
    UNION ALL SELECT 'inventory', inventory_id FROM inventory
    UNION ALL SELECT 'language', row_number() OVER () FROM film GROUP BY language_name
    UNION ALL SELECT 'payment', payment_id FROM payment
    UNION ALL SELECT 'rental', rental_id FROM rental
    UNION ALL SELECT 'staff', staff_id FROM staff
    UNION ALL SELECT 'store', managed_store_id FROM stores
    -- One surplus row for each table, so that the empty ones are listed too.
    UNION ALL SELECT unnest([
        'actor', 'address', 'category', 'city', 'country', 'customer', 'film', 'film_actor',
        'film_category', 'inventory', 'language', 'payment', 'rental', 'staff', 'store'
    ]), NULL
), orphans (child, orphaned) AS (
    SELECT replace(table_name, 'rental_customer', 'customer'), violation_count
    FROM ${check_foreign_keys}
    WHERE column_name != 'store_address_id'
    UNION ALL
    SELECT 'store', count(store_address_id)
    FROM stores ANTI JOIN address ON address.address_id = store_address_id
)
SELECT
    table_name,
    count(*) - 1 AS loaded_rows,
    if(table_name = 'store', (SELECT count(*) - count(DISTINCT [managed_store_id]) FROM stores), 0)
        AS duplicate_keys,
    (SELECT coalesce(sum(orphaned), 0)::bigint FROM orphans WHERE child = table_name)
        AS orphan_references,
    coalesce(max(id), 0) + 1 AS next_id
FROM ids
GROUP BY table_name
