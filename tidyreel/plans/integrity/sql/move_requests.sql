-- Each account's last request to move to another id.
SELECT
    customer_id,
    first(new_customer_id ORDER BY changed_at DESC, change_id DESC) AS new_customer_id
FROM customer_changes
WHERE new_customer_id IS NOT NULL
GROUP BY customer_id
