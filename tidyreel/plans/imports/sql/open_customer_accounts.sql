WITH newcomers AS (
    SELECT staging_id AS source_staging_id, first_name, last_name, email
    FROM ${accepted_orders} AS orders
    ANTI JOIN rental_customer ON lower(trim(rental_customer.email, ' ')) = orders.email
    QUALIFY staging_id = max(staging_id) OVER (PARTITION BY email)
)
SELECT
    (SELECT coalesce(max(customer_id), 0) FROM rental_customer)
        + row_number() OVER (ORDER BY source_staging_id) AS customer_id,
    *,
    true AS activebool,
    DATE '2026-07-01' AS create_date,
    TIMESTAMP '2026-07-01' AS last_update,
    NULL::int AS active
FROM newcomers
