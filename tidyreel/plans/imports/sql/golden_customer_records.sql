SELECT
    cluster_id,
    count(*) AS row_count,
    arg_min(full_name, place) FILTER (first_name || last_name IS NOT NULL) AS full_name,
    arg_min(email, place) AS email,
    arg_min(phone, place) AS phone,
    arg_min(age, place) AS age,
    arg_min(city, place) FILTER (matched) AS city,
    max(order_date) AS last_order_date,
    count(DISTINCT email) AS email_count,
    count(DISTINCT phone) AS phone_count
FROM (
    SELECT *, row_number() OVER (ORDER BY order_date DESC, staging_id DESC) AS place
    FROM ${judged_orders}
)
JOIN ${customer_identity_clusters} USING (staging_id)
GROUP BY cluster_id
