WITH verdicts AS (
    SELECT
        age_raw SIMILAR TO '-0+|0*(\d\d?|1[01]\d|120)' AS good_age,
        unit_price_raw SIMILAR TO '-?\d+(\.\d+)?' AND unit_price_raw NOT SIMILAR TO '-.*[1-9].*'
            AS good_price,
        quantity_raw SIMILAR TO '\d+' AND trim(quantity_raw, '0') != '' AS good_quantity
    FROM staging_customers
)
SELECT
    sum((good_age IS FALSE)::int)::bigint AS invalid_age_count,
    sum((good_price IS FALSE)::int)::bigint AS invalid_price_count,
    sum((good_quantity IS FALSE)::int)::bigint AS invalid_quantity_count
FROM verdicts
