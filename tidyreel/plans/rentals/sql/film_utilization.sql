WITH spans AS (
    SELECT
        inventory_id,
        greatest(rental_date, TIMESTAMP '2026-01-01') AS taken,
        least(return_date, TIMESTAMP '2026-07-01') AS returned
    FROM rental
    WHERE taken < returned
), stretches AS (
    SELECT
        inventory_id,
        sum(step) OVER clock AS loans,
        lead(epoch_us(instant)) OVER clock - epoch_us(instant) AS micros
    FROM (SELECT inventory_id, unnest([taken, returned]) AS instant, unnest([1, -1]) AS step FROM spans)
    WINDOW clock AS (PARTITION BY inventory_id ORDER BY instant)
), lent AS (
    SELECT inventory_id, sum(micros) AS micros FROM stretches WHERE loans > 0 GROUP BY ALL
)
SELECT
    film_id, store_id, count(*) AS copies, count(*) - count(micros) AS idle_copies,
    coalesce(sum(micros), 0) / 3600e6 AS hours_out, hours_out / (copies * 4344) AS utilization
FROM inventory
LEFT JOIN lent USING (inventory_id)
GROUP BY film_id, store_id
