SELECT
    store_id, last_day(payment_date) AS month_end, count(*) AS payments,
    count(DISTINCT customer_id) AS payers, sum(amount)::decimal(18, 2) AS total_sales
FROM ${traced_payments}
GROUP BY ROLLUP (store_id, month_end)
HAVING count(*) > 0
