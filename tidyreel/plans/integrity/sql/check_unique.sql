WITH keyed (table_name, id, parts) AS (
    SELECT 'rental', rental_id, [rental_date::text, inventory_id::text, customer_id::text] FROM rental
    UNION ALL SELECT 'staff', staff_id, [managed_store_id::text] FROM staff
    UNION ALL SELECT 'customer_changes', change_id, [change_id::text] FROM customer_changes
    UNION ALL SELECT 'staging_customers', staging_id, [email_raw, phone_raw] FROM staging_customers
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS violation_count
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY table_name, parts
HAVING violation_count > 1
