SELECT
    count(*) AS candidate_count,
    count(*) - count(invalid_reason) AS valid_candidate_count,
    count(nullif(rn, 1)) AS duplicate_candidate_count
FROM ${judged_orders}
