SELECT
    column_name,
    regexp_replace(regexp_replace(value, '\pL+', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count,
    min(value) AS example
FROM ${raw_cells}
WHERE value IS NOT NULL
    AND column_name IN ('phone', 'age', 'order_date', 'product_id', 'quantity', 'unit_price')
GROUP BY ALL
