WITH copy_days AS (
    SELECT
        store_id,
        inventory_id,
        unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY)) AS midnight
    FROM inventory
), states AS (
    SELECT
        *,
        EXISTS (
            FROM rental
            WHERE rental.inventory_id = copy_days.inventory_id
                AND rental_date <= midnight
                AND midnight < coalesce(return_date, 'infinity')
        ) AS is_out
    FROM copy_days
)
SELECT
    store_id, midnight::date AS stock_date, count(*) FILTER (is_out) AS copies_out,
    count(*) FILTER (NOT is_out) AS copies_in
FROM states
GROUP BY ALL
