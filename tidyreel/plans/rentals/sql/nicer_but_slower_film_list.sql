WITH spelled AS (
    SELECT
        film_id AS fid,
        array_to_string([upper(name[1]) || lower(name[2:]) FOR name IN [first_name, last_name]], '')
            AS actor
    FROM film_actor
)
SELECT listed.* EXCLUDE (actors), string_agg(actor, ', ' ORDER BY actor) AS actors
FROM ${film_list} AS listed
JOIN spelled USING (fid)
GROUP BY ALL
