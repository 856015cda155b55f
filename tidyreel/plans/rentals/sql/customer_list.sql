SELECT
    customer_id AS id, concat(first_name, ' ', last_name) AS name, address.address,
    postal_code AS zip_code, phone, city, country, if(activebool, 'active', '') AS notes,
    store_id AS sid
FROM rental_customer
JOIN address USING (address_id)
