WITH counted AS (
    SELECT
        stage,
        unnest(['full_name', 'email', 'phone', 'age', 'city', 'order_date']) AS column_name,
        unnest([
            count(full_name), count(email), count(phone), count(age), count(city), count(order_date)
        ]) AS filled_count,
        count(staging_id) AS total
    FROM (VALUES ('candidates'), ('final')) AS stages (stage)
    LEFT JOIN ${judged_orders} ON stage = 'candidates' OR reject_reason IS NULL
    GROUP BY stage
)
SELECT
    stage, column_name, filled_count,
    ((20000 * filled_count + total) // nullif(2 * total, 0) * 0.01)::decimal(5, 2) AS fill_rate
FROM counted
ORDER BY stage, column_name
