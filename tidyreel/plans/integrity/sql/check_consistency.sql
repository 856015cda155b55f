SELECT 'rental' AS table_name, rental_id AS row_id, 'returned before it was rented' AS problem
FROM rental
WHERE return_date < rental_date
UNION ALL
SELECT 'payment', payment_id, 'paid before the rental'
FROM payment JOIN rental USING (rental_id)
WHERE payment_date < rental_date
UNION ALL
SELECT 'payment', payment_id, 'paid by someone else'
FROM payment JOIN rental USING (rental_id)
WHERE payment.customer_id != rental.customer_id
