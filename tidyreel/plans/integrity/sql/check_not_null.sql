SELECT change_id, column_name, customer_id, count(*) AS violation_count
FROM (
    UNPIVOT (
        SELECT
            change_id,
            customer_id,
            COLUMNS(['store_id', 'first_name', 'last_name', 'address_id', 'activebool', 'create_date'])
                IS NULL
        FROM customer_changes
        WHERE op != 'delete'
    ) ON COLUMNS(* EXCLUDE (change_id, customer_id)) INTO NAME column_name VALUE is_missing
)
WHERE is_missing
GROUP BY ALL
