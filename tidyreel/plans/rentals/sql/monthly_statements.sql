WITH fees AS (
    SELECT customer_id, last_day(rental_date) AS month_end, sum(rental_rate + late_days) AS owed
    FROM ${charged_rentals}
    GROUP BY ALL
), takings AS (
    SELECT customer_id, last_day(payment_date) AS month_end, sum(amount) AS paid
    FROM payment
    GROUP BY ALL
)
SELECT
    customer_id,
    month_end,
    coalesce(owed, 0)::decimal(18, 2) AS charges,
    coalesce(paid, 0)::decimal(18, 2) AS payments,
    (sum(charges - payments) OVER (PARTITION BY customer_id ORDER BY month_end))::decimal(18, 2)
        AS closing_balance
FROM fees
FULL JOIN takings USING (customer_id, month_end)
WHERE customer_id IN (SELECT customer_id FROM rental_customer)
