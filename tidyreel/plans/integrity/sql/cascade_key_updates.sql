WITH allowed AS (
    SELECT customer_id AS old_customer_id, new_customer_id
    FROM ${move_requests}
    SEMI JOIN rental_customer USING (customer_id)
    WHERE new_customer_id NOT IN (SELECT customer_id FROM rental_customer)
    QUALIFY count(*) OVER (PARTITION BY new_customer_id) = 1
), owned (table_name, row_id, old_customer_id) AS (
    SELECT 'rental_customer', customer_id, customer_id FROM rental_customer
    UNION ALL SELECT 'rental', rental_id, customer_id FROM rental
    UNION ALL SELECT 'payment', payment_id, customer_id FROM payment
)
SELECT * FROM owned JOIN allowed USING (old_customer_id)
