WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS holding
    FROM (
        SELECT DISTINCT (customer_id, staff_id, rental_date) AS checkout, film_id
        FROM rental
        JOIN inventory USING (inventory_id)
    )
)
SELECT
    a.film_id AS film_id_a,
    b.film_id AS film_id_b,
    count(*) AS checkouts,
    checkouts / a.holding AS confidence,
    confidence * (SELECT count(DISTINCT checkout) FROM taken) / b.holding AS lift
FROM taken AS a
JOIN taken AS b ON a.checkout = b.checkout AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.holding, b.holding
HAVING checkouts >= 2
