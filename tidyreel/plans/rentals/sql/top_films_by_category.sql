WITH films AS (
    SELECT category, film_id, title, sum(amount)::decimal(18, 2) AS total_sales
    FROM ${traced_payments}
    JOIN ${film_categories} USING (film_id)
    JOIN film USING (film_id)
    GROUP BY ALL
)
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, film_id))::int AS place,
    film_id,
    title,
    total_sales,
    total_sales::double / nullif(sum(total_sales) OVER (PARTITION BY category), 0) AS sales_share
FROM films
QUALIFY place <= 10
