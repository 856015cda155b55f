SELECT
    film_id, store_id, count(*) AS copies, count(*) FILTER (in_stock) AS available_count,
    coalesce(list(inventory_id ORDER BY inventory_id) FILTER (in_stock), []) AS inventory_ids
FROM inventory
JOIN ${inventory_in_stock} USING (inventory_id)
GROUP BY ALL
