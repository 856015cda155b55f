SELECT 'blank' AS check_name, column_name, null_count AS failed_count FROM ${profile_nulls}
UNION ALL
SELECT 'format', unnest(['email', 'phone', 'order_date']), unnest([*COLUMNS(*)])
FROM ${profile_formats}
UNION ALL
SELECT 'range', unnest(['age', 'unit_price', 'quantity']), unnest([*COLUMNS(*)])
FROM ${profile_ranges}
ORDER BY check_name, column_name
