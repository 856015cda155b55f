WITH charges AS (
    SELECT *, (rental_rate + late_days)::decimal(18, 2) AS charge
    FROM ${charged_rentals}
    WHERE rental_date <= TIMESTAMP '2026-07-01' AND charge > 0
), credits AS (
    SELECT customer_id, sum(amount) AS paid
    FROM payment
    WHERE payment_date <= TIMESTAMP '2026-07-01'
    GROUP BY ALL
)
SELECT
    rental_id,
    customer_id,
    charge,
    least(charge, sum(charge) OVER oldest_first - greatest(paid, 0))::decimal(18, 2) AS unpaid,
    (DATE '2026-07-01' - rental_date::date)::int AS age_days
FROM charges
LEFT JOIN credits USING (customer_id)
WINDOW oldest_first AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
QUALIFY unpaid > 0
