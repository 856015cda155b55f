WITH states AS (
    SELECT customer_id, true AS present, store_id, address_id, email, activebool FROM rental_customer
    UNION ALL BY NAME
    SELECT customer_id, op != 'delete' AS present, store_id, address_id, email, activebool, changed_at
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), numbered AS (
    -- Within an unbroken run of equal states, the two row numbers differ by a constant.
    SELECT
        *,
        lead(changed_at) OVER whole AS next_change,
        row_number() OVER whole AS step,
        step - row_number() OVER alike AS run
    FROM states
    WINDOW
        whole AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST),
        alike AS (
            PARTITION BY customer_id, present, store_id, address_id, email, activebool
            ORDER BY changed_at NULLS FIRST
        )
)
SELECT
    customer_id, first(changed_at ORDER BY step) AS valid_from,
    last(next_change ORDER BY step) AS valid_to, store_id, address_id, email, activebool
FROM numbered
WHERE present
GROUP BY customer_id, store_id, address_id, email, activebool, run
