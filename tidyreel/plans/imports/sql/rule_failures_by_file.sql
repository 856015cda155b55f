WITH checks AS (
    UNPIVOT (
        SELECT
            source_file,
            COLUMNS([
                'first_name', 'last_name', 'email', 'phone', 'age', 'order_date', 'product_id',
                'quantity', 'unit_price'
            ]) IS NULL
        FROM ${judged_orders}
    ) ON COLUMNS(* EXCLUDE source_file) INTO NAME field_name VALUE failed
), files AS (
    SELECT source_file, field_name, count(*) AS row_count, count(*) FILTER (failed) AS failed_count
    FROM checks
    GROUP BY ALL
)
SELECT
    *,
    ((20000 * failed_count + row_count) // (2 * row_count) * 0.01)::decimal(5, 2) AS failed_percent,
    failed_count >= 5
        AND failed_count * sum(row_count) OVER field > 3 * row_count * sum(failed_count) OVER field
        AS suspect
FROM files
WINDOW field AS (PARTITION BY field_name)
