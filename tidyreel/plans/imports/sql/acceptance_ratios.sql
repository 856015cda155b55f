SELECT
    category,
    row_count,
    ((20000 * row_count + staging_count) // nullif(2 * staging_count, 0) * 0.01)::decimal(5, 2)
        AS ratio_percent
FROM (
    SELECT
        unnest(['staging', 'final', 'rejected']) AS category,
        unnest([staging_count, final_count, rejected_count]) AS row_count,
        staging_count
    FROM ${load_summary}
)
