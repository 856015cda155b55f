WITH log AS (
    SELECT DISTINCT change_id, changed_at, op, customer_id FROM customer_changes
), usual AS (
    SELECT
        count(*) FILTER (op != 'delete')
            / greatest(epoch(max(changed_at) - min(changed_at)), 1) AS rate,
        to_seconds(greatest(2, round_even(1 / greatest(rate, 1 / 30), 0))) AS pause
    FROM log
), busy AS (
    SELECT DISTINCT changed_at
    FROM log, usual, range(2) AS shifts (shift)
    WHERE op = 'delete'
    QUALIFY count(*) OVER (PARTITION BY floor(epoch(changed_at)) - shift) > 2 * rate
), marked AS (
    SELECT changed_at, changed_at - lag(changed_at) OVER (ORDER BY changed_at) > pause AS opens
    FROM busy, usual
), runs AS (
    SELECT min(changed_at) AS first_delete, max(changed_at) AS last_delete
    FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY changed_at) AS run FROM marked)
    GROUP BY run
)
SELECT
    first_delete,
    last_delete,
    count(DISTINCT customer_id) AS deleted_customers,
    first_delete - INTERVAL 1 MICROSECOND AS recover_to
FROM runs JOIN log ON op = 'delete' AND changed_at BETWEEN first_delete AND last_delete, usual
GROUP BY first_delete, last_delete, rate
HAVING deleted_customers > greatest(5, 10 * rate * greatest(epoch(last_delete - first_delete), 1))
