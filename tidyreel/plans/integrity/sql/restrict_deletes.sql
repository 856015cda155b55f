WITH requests AS (
    SELECT
        'rental_customer' AS table_name,
        customer_id AS row_id,
        (SELECT count(*) FROM rental WHERE customer_id = account.customer_id)
            + (SELECT count(*) FROM payment WHERE customer_id = account.customer_id) AS referring_rows
    FROM rental_customer AS account
    WHERE customer_id IN (SELECT customer_id FROM customer_changes WHERE op = 'delete')
    UNION ALL
    SELECT 'rental', rental_id, (SELECT count(*) FROM payment WHERE rental_id = rental.rental_id)
    FROM rental
    WHERE return_date < TIMESTAMP '2025-04-01'
)
SELECT *, referring_rows = 0 AS deleted FROM requests
