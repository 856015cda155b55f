SELECT payment_id, lag(payment_id) OVER equals AS previous_payment_id, customer_id, rental_id, amount
FROM payment
WHERE amount > 0
WINDOW equals AS (PARTITION BY customer_id, rental_id, amount ORDER BY payment_date, payment_id)
QUALIFY payment_date <= lag(payment_date) OVER equals + INTERVAL 60 SECOND
