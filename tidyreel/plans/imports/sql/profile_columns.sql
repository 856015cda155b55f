WITH counted AS (
    SELECT column_name, value, count(staging_id) AS held FROM ${raw_cells} GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(held) FILTER (value IS NULL), 0)::bigint AS null_count,
    count(value) AS distinct_count,
    coalesce(sum(held - 1) FILTER (value IS NOT NULL), 0)::bigint AS duplicate_excess,
    min(length(value))::int AS min_length,
    max(length(value))::int AS max_length,
    first(value ORDER BY held DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(held) FILTER (value IS NOT NULL) AS top_count
FROM counted
GROUP BY column_name
