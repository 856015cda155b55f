SELECT
    count(*) AS staging_count,
    count(*) - count(reject_reason) AS final_count,
    count(reject_reason) AS rejected_count
FROM ${judged_orders}
