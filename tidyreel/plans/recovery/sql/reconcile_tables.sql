WITH sound AS MATERIALIZED (
    SELECT folder, fields AS f FROM ${dump_lines} WHERE sound
), dumped (table_name, row_id, cells) AS (
    SELECT folder, f[1]::bigint, [f[1]::bigint::text] || [
        f[2]::bigint::text, f[3], f[4], f[5], f[6]::bigint::text, f[7]::boolean::text, f[8],
        f[9]::timestamp::text, f[10]::int::text
    ] FROM sound WHERE folder = 'rental_customer'
    UNION ALL SELECT folder, f[1]::bigint, [f[1]::bigint::text] || [
        f[2]::timestamp::text, f[3]::bigint::text, f[4]::bigint::text, f[5]::timestamp::text,
        f[6]::bigint::text, f[7]::timestamp::text
    ] FROM sound WHERE folder = 'rental'
    UNION ALL SELECT folder, f[1]::bigint, [f[1]::bigint::text] || [
        f[2]::bigint::text, f[3]::bigint::text, f[4]::bigint::text, f[5]::decimal(5, 2)::text,
        f[6]::timestamp::text
    ] FROM sound WHERE folder = 'payment'
), live (table_name, row_id, live_cells, headings) AS (
    SELECT 'rental_customer', customer_id, [UNPACK(COLUMNS(*)::text)], json_keys(to_json(t))
    FROM rental_customer AS t
    UNION ALL SELECT 'rental', rental_id, [UNPACK(COLUMNS(*)::text)], json_keys(to_json(t))
    FROM rental AS t
    UNION ALL SELECT 'payment', payment_id, [UNPACK(COLUMNS(*)::text)], json_keys(to_json(t))
    FROM payment AS t
)
SELECT
    table_name,
    row_id,
    CASE
        WHEN copies > 1 THEN 'repeated'
        WHEN copies IS NULL THEN 'only_live'
        WHEN live_cells IS NULL THEN 'only_dump'
        WHEN live_cells IS DISTINCT FROM cells THEN 'changed'
    END AS status,
    coalesce(copies, 0) AS dump_rows,
    if(
        status = 'changed',
        [headings[i] FOR i IN range(1, len(cells) + 1) IF cells[i] IS DISTINCT FROM live_cells[i]],
        []
    ) AS changed_columns
FROM live
FULL JOIN (
    SELECT table_name, row_id, count(*) AS copies, first(cells) AS cells FROM dumped GROUP BY ALL
) USING (table_name, row_id)
WHERE status IS NOT NULL
