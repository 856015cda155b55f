SELECT column_name, count(staging_id) - count(*) FILTER (regexp_matches(value, '[^ ]')) AS null_count
FROM ${raw_cells}
WHERE column_name IN ('first_name', 'last_name', 'email', 'phone', 'city', 'order_date')
GROUP BY ALL
ORDER BY column_name
