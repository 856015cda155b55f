WITH entries AS (
    SELECT DISTINCT actor_id, category || ': ' || string_agg(title, ', ' ORDER BY title) AS entry
    FROM film_actor
    JOIN film USING (film_id)
    JOIN ${film_categories} USING (film_id)
    GROUP BY actor_id, category
)
SELECT actor_id, first_name, last_name, string_agg(entry, ', ' ORDER BY entry) AS film_info
FROM (SELECT DISTINCT actor_id, first_name, last_name FROM film_actor)
LEFT JOIN entries USING (actor_id)
GROUP BY ALL
