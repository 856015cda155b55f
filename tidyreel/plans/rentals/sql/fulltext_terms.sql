WITH words AS (
    SELECT film_id, lower(unnest(tokens)) AS term, generate_subscripts(tokens, 1)::int AS place
    FROM (
        SELECT film_id, regexp_extract_all(concat(title, ' ', description), '[\pL\pN]+') AS tokens
        FROM film
    )
)
SELECT film_id, term, list(place ORDER BY place) AS positions
FROM words
WHERE term NOT IN (
    'a', 'an', 'and', 'at', 'by', 'for', 'from', 'in', 'is', 'of', 'on', 'or', 's', 'the', 'this',
    'to', 'with'
)
GROUP BY ALL
