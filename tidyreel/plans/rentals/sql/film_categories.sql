-- One row per film and distinct non-null category name.
SELECT film_id, unnest(list_distinct(categories)) AS category FROM film
