WITH deciding AS (
    SELECT DISTINCT ON (customer_id) *
    FROM customer_changes
    WHERE changed_at <= TIMESTAMP '2026-08-01' AND NOT (
        op = 'delete'
        AND EXISTS (FROM ${find_mass_deletes} WHERE changed_at BETWEEN first_delete AND last_delete)
    )
    ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM rental_customer ANTI JOIN deciding USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, op, new_customer_id), changed_at AS last_update
FROM deciding
WHERE op != 'delete'
