SELECT
    staging_id,
    city_alias,
    ifnull(city_name, 'Bilinmiyor') AS city,
    ifnull(country_code, 'TR') AS country_code,
    city_name IS NOT NULL AS matched
FROM (
    SELECT staging_id, ifnull(nullif(lower(trim(city_raw, ' ')), ''), 'bilinmiyor') AS city_alias
    FROM staging_customers
)
LEFT JOIN dim_city_lookup USING (city_alias)
