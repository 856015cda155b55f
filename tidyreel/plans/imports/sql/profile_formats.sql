SELECT
    count(*) - count(email) AS invalid_email_count,
    count(*) - count(*) FILTER (
        regexp_replace(phone_raw, '[^0-9]', '', 'g') SIMILAR TO '(|0|90|900)\d{10}'
    ) AS invalid_phone_count,
    count(*) - count(*) FILTER (
        regexp_replace(trim(order_date_raw, ' '), '\d', '9', 'g')
        IN ('9999-99-99', '99/99/9999', '99.99.9999')
    ) AS inconsistent_date_count
FROM staging_customers
JOIN ${clean_contact_fields} USING (staging_id)
