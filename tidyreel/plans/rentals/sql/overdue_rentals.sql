WITH still_out AS (
    SELECT
        *,
        (epoch_us(TIMESTAMP '2026-07-01') - epoch_us(rental_date)) // 86400000000 - rental_duration
            AS days_overdue
    FROM ${charged_rentals}
    WHERE rental_date <= TIMESTAMP '2026-07-01'
        AND coalesce(return_date, 'infinity') > TIMESTAMP '2026-07-01'
)
SELECT
    rental_id, customer_id, email, phone, title, days_overdue,
    days_overdue::decimal(18, 2) AS late_fee,
    if(days_overdue > 2 * rental_duration, replacement_cost, 0)::decimal(5, 2) AS replacement_charge
FROM still_out
LEFT JOIN rental_customer USING (customer_id)
LEFT JOIN address USING (address_id)
WHERE days_overdue > 0
