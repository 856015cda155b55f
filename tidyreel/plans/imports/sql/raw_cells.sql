-- One row per staged row and raw column. Without staged rows, one per column with no staging_id.
SELECT column_name, staging_id, cells.value
FROM unnest([
    'first_name', 'last_name', 'email', 'phone', 'age', 'city', 'country', 'order_date',
    'product_id', 'quantity', 'unit_price'
]) AS fields (column_name)
LEFT JOIN (
    FROM staging_customers UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_raw$')))
) AS cells ON cells.name = column_name || '_raw'
