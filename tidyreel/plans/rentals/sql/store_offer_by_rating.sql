WITH limits AS (
    SELECT unnest(['G', 'PG', 'PG-13', 'R', 'NC-17']) AS rating, unnest([1, 2, 3, 4, 5]) AS place
), copies AS (
    SELECT
        inventory.*,
        place,
        inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS in_stock,
        (
            SELECT sum(amount) FROM payment JOIN rental USING (rental_id)
            WHERE rental.inventory_id = inventory.inventory_id
        ) AS sales
    FROM inventory JOIN film USING (film_id) JOIN limits USING (rating)
)
SELECT
    stores.store_id,
    rating AS rating_limit,
    limits.place AS rating_rank,
    count(inventory_id) AS copies,
    count(DISTINCT film_id) AS films,
    count(DISTINCT film_id) FILTER (in_stock) AS films_in_stock,
    coalesce(sum(sales), 0)::decimal(18, 2) AS total_sales
FROM (SELECT DISTINCT store_id FROM inventory) AS stores
CROSS JOIN limits
LEFT JOIN copies ON copies.store_id = stores.store_id AND copies.place <= limits.place
GROUP BY 1, 2, 3
