WITH earlier AS ${judged_orders}, corrected AS (
    SELECT * EXCLUDE (swapped) REPLACE (
        if(swapped, phone_raw, email_raw) AS email_raw,
        if(swapped, email_raw, phone_raw) AS phone_raw,
        if(trim(order_date_raw, ' ') SIMILAR TO '\d{4}/\d\d/\d\d', replace(order_date_raw, '/', '-'), order_date_raw)
            AS order_date_raw,
        if(trim(unit_price_raw, ' ') SIMILAR TO '\d+,\d\d?', replace(unit_price_raw, ',', '.'), unit_price_raw)
            AS unit_price_raw
    )
    FROM (
        SELECT *, phone_raw LIKE '%@%' AND coalesce(email_raw, '') NOT LIKE '%@%' AS swapped
        FROM staging_customers
    )
), later AS (
    WITH staging_customers AS (FROM corrected) FROM ${judged_orders}
)
SELECT
    staging_id, earlier.reject_reason AS old_reason, later.reject_reason AS new_reason,
    later.email, later.phone, later.order_date, later.unit_price
FROM earlier JOIN later USING (staging_id)
WHERE old_reason IS DISTINCT FROM new_reason
