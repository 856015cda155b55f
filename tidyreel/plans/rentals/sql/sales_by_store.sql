SELECT
    staff_id AS manager_staff_id, managed_store_id AS store_id, concat(city, ',', country) AS store,
    concat(first_name, ' ', last_name) AS manager, total_sales
FROM (
    SELECT store_id AS managed_store_id, sum(amount)::decimal(18, 2) AS total_sales
    FROM ${traced_payments}
    GROUP BY ALL
)
JOIN staff USING (managed_store_id)
JOIN address ON address.address_id = store_address_id
ORDER BY country, city
