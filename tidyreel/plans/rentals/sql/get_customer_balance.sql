WITH fees AS (
    SELECT customer_id, sum(rental_rate) AS rates, sum(late_days) AS late
    FROM ${charged_rentals}
    WHERE rental_date <= TIMESTAMP '2026-04-01'
    GROUP BY ALL
), takings AS (
    SELECT customer_id, sum(amount) AS paid
    FROM payment
    WHERE payment_date <= TIMESTAMP '2026-04-01'
    GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(rates, 0)::decimal(18, 2) AS rental_fees,
    coalesce(late, 0)::decimal(18, 2) AS late_fees,
    coalesce(paid, 0)::decimal(18, 2) AS payments,
    (rental_fees + late_fees - payments)::decimal(18, 2) AS balance
FROM rental_customer
LEFT JOIN fees USING (customer_id)
LEFT JOIN takings USING (customer_id)
