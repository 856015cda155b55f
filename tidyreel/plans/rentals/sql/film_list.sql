SELECT
    film_id AS fid, title, description, category, rental_rate AS price, film_length AS length, rating,
    string_agg(actor, ', ' ORDER BY actor) AS actors
FROM film
JOIN ${film_categories} USING (film_id)
JOIN (SELECT film_id, concat(first_name, ' ', last_name) AS actor FROM film_actor) USING (film_id)
GROUP BY ALL
