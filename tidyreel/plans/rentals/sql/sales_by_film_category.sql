SELECT category, sum(amount)::decimal(18, 2) AS total_sales
FROM ${traced_payments}
JOIN ${film_categories} USING (film_id)
GROUP BY category
ORDER BY total_sales DESC
