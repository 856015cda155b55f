WITH verdicts AS (
    SELECT
        'film' AS table_name, film_id AS row_id, length(title) > 255 AS title,
        length(language_name) > 20 AS language_name,
        rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') AS rating,
        release_year NOT BETWEEN 1901 AND 2155 AS release_year
    FROM film
    UNION ALL BY NAME
    SELECT 'film_actor' AS table_name, actor_id AS row_id, length(COLUMNS('st_name$')) > 45
    FROM film_actor
    UNION ALL BY NAME
    SELECT
        'rental_customer' AS table_name, customer_id AS row_id, length(COLUMNS('st_name$')) > 45,
        length(email) > 50 AS email
    FROM rental_customer
    UNION ALL BY NAME
    SELECT
        'staff' AS table_name, staff_id AS row_id, length(COLUMNS('st_name$')) > 45,
        length(email) > 50 AS email, length(username) > 16 AS username
    FROM staff
    UNION ALL BY NAME
    SELECT
        'address' AS table_name, address_id AS row_id,
        length(COLUMNS(['address', 'address2', 'city', 'country'])) > 50,
        length(COLUMNS(['district', 'phone'])) > 20, length(postal_code) > 10 AS postal_code
    FROM address
)
SELECT table_name, column_name, row_id, count(*) AS violation_count
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE broken)
WHERE broken
GROUP BY ALL
