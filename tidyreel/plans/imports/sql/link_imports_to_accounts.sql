WITH activity AS (
    SELECT lower(trim(email, ' ')) AS email, customer_id, rented, latest, paid
    FROM rental_customer
    LEFT JOIN (
        SELECT customer_id, count(*) AS rented, max(rental_date) AS latest FROM rental GROUP BY ALL
    ) USING (customer_id)
    LEFT JOIN (SELECT customer_id, sum(amount) AS paid FROM payment GROUP BY ALL) USING (customer_id)
)
SELECT
    staging_id, email, count(customer_id) AS accounts, min(customer_id) AS first_customer_id,
    coalesce(sum(rented), 0)::bigint AS rentals, max(latest) AS last_rental,
    coalesce(sum(paid), 0)::decimal(18, 2) AS total_paid
FROM ${accepted_orders}
LEFT JOIN activity USING (email)
GROUP BY staging_id, email
