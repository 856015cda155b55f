WITH entries AS (
    SELECT customer_id, rental_date AS booked_at, rental_rate + late_days AS amount
    FROM ${charged_rentals}
    UNION ALL
    SELECT customer_id, payment_date, -amount FROM payment
), balances AS (
    SELECT DISTINCT
        customer_id,
        booked_at,
        sum(amount) OVER (PARTITION BY customer_id ORDER BY booked_at) AS owed
    FROM entries
)
SELECT rental_id, rental.customer_id, rental_date, coalesce(owed, 0)::decimal(18, 2) AS balance
FROM rental
ASOF LEFT JOIN balances ON rental.customer_id = balances.customer_id AND rental_date >= booked_at
