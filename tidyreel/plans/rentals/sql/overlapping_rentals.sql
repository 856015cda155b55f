SELECT
    inventory_id, a.rental_id AS rental_id_a, b.rental_id AS rental_id_b,
    greatest(a.rental_date, b.rental_date) AS overlap_start,
    least(a.return_date, b.return_date) AS overlap_end
FROM rental AS a
JOIN rental AS b USING (inventory_id)
WHERE a.rental_id < b.rental_id AND overlap_start < coalesce(overlap_end, 'infinity')
