WITH accepted_text AS (
    SELECT
        staging_id,
        regexp_extract(age_raw, '^ *(\d+) *$', 1) AS years,
        regexp_extract(product_id_raw, '^ *(\d+) *$', 1) AS product,
        regexp_extract(quantity_raw, '^ *(\d+) *$', 1) AS pieces,
        regexp_extract(unit_price_raw, '^ *(\d+(\.\d+)?) *$', 1) AS price,
        regexp_replace(
            trim(order_date_raw, ' '),
            '^(\d\d)(?:/(\d\d)/|\.(\d\d)\.)(\d{4})$',
            '\4-\2\3-\1'
        ) AS iso_day
    FROM staging_customers
), numbers AS (
    SELECT
        staging_id,
        if(try_cast(years AS int) <= 120, try_cast(years AS int), NULL) AS age,
        if(iso_day SIMILAR TO '\d{4}-\d\d-\d\d' AND iso_day >= '0001', try_cast(iso_day AS date), NULL)
            AS order_date,
        try_cast(product AS int) AS product_id,
        nullif(try_cast(pieces AS int), 0) AS quantity,
        try_cast(try_cast(price AS decimal(38, 2)) AS decimal(12, 2)) AS unit_price,
        quantity::decimal(20, 0) * unit_price AS worth
    FROM accepted_text
)
SELECT
    staging_id,
    age,
    ['18-24', '25-34', '35-49', '50+'][1 + (age >= 25)::int + (age >= 35)::int + (age >= 50)::int]
        AS age_group,
    order_date,
    product_id,
    quantity,
    unit_price,
    ['Yeni', 'Standart', 'Premium'][1 + (worth >= 250)::int + (worth >= 1000)::int]
        AS customer_segment,
    try_cast(worth AS decimal(12, 2)) AS total_amount
FROM numbers
