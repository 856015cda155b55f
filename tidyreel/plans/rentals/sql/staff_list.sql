SELECT
    staff_id AS id, concat(first_name, ' ', last_name) AS name, address.address,
    postal_code AS zip_code, phone, city, country, store_id AS sid
FROM staff
JOIN address USING (address_id)
