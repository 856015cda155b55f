SELECT
    customer_id,
    last_day(payment_date) AS month_end,
    count(*) AS purchases,
    sum(payment.amount)::decimal(18, 2) AS amount
FROM payment
SEMI JOIN rental_customer USING (customer_id)
GROUP BY ALL
HAVING count(*) > 5 AND sum(payment.amount) > 30
