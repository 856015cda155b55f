SELECT
    row_number() OVER (ORDER BY staging_id) AS customer_id, staging_id AS source_staging_id,
    full_name, email, phone, age, age_group, customer_segment, city, country_code, order_date,
    product_id, quantity, unit_price, total_amount, TIMESTAMP '2026-07-01' AS loaded_at
FROM ${accepted_orders}
