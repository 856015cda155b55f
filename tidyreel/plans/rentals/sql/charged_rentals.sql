-- The rentals whose copy and film are known, with the film's terms and the days returned late.
SELECT
    rental_id, customer_id, rental_date, return_date, title, rental_duration, rental_rate,
    replacement_cost,
    greatest((epoch_us(return_date) - epoch_us(rental_date)) // 86400000000 - rental_duration, 0)
        AS late_days
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
