SELECT *
FROM rental_customer
SEMI JOIN (
    SELECT customer_id
    FROM payment
    WHERE strftime(payment_date, '%Y-%m') = '2026-03'
    GROUP BY ALL
    HAVING count(*) > 5 AND sum(amount) > 30
) USING (customer_id)
