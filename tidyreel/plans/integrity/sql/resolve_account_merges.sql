WITH RECURSIVE moves AS ${move_requests}, settled (customer_id, final_customer_id, hops) AS (
    SELECT customer_id, new_customer_id, 1::bigint
    FROM moves
    WHERE new_customer_id NOT IN (SELECT customer_id FROM moves)
    UNION ALL
    SELECT moves.customer_id, final_customer_id, hops + 1
    FROM settled
    JOIN moves ON moves.new_customer_id = settled.customer_id
)
SELECT customer_id, final_customer_id, hops, hops IS NULL AS circular
FROM moves
LEFT JOIN settled USING (customer_id)
