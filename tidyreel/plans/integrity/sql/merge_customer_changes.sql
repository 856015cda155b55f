WITH deciding AS (
    SELECT DISTINCT ON (customer_id) *
    FROM customer_changes
    WHERE op = 'delete' OR (
        COLUMNS(['store_id', 'address_id', 'activebool', 'create_date']) IS NOT NULL
        AND length(first_name) <= 45
        AND length(last_name) <= 45
        AND coalesce(length(email), 0) <= 50
    )
    ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM rental_customer ANTI JOIN deciding USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, op, new_customer_id), TIMESTAMP '2026-08-01' AS last_update
FROM deciding
WHERE op != 'delete'
