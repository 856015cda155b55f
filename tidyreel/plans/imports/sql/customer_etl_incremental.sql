SELECT
    staging_id, email, phone, reject_reason IS NULL AS accepted,
    if(reject_reason IS NULL, city, NULL) AS city, reject_reason
FROM ${judged_orders}
