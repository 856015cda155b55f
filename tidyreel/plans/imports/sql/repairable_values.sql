WITH repairs (field_name, repair, source, pattern, replacement) AS (
    VALUES
        ('email', 'stray white space', 'email', '[\s\v]+', ''),
        ('email', 'at spelled out', 'email', ' at |\[at\]', '@'),
        ('email', 'swapped with phone', 'phone', '', ''),
        ('phone', '00 for plus', 'phone', '^00', '+'),
        ('phone', 'bracketed zero', 'phone', '\(0\)', ''),
        ('phone', 'extension', 'phone', 'ext\. *[0-9]+', ''),
        ('phone', 'swapped with email', 'email', '', ''),
        ('age', 'stray white space', 'age', '[\s\v]+', ''),
        ('age', 'plus sign or zero fraction', 'age', '^\+|\.0+$', ''),
        ('order_date', 'month before day', 'order_date', '^(\d\d)/(\d\d)/', '\2/\1/'),
        ('order_date', 'time of day', 'order_date', ' \d\d:[\d:]+$', ''),
        ('product_id', 'letter prefix', 'product_id', '^[A-Z]+-', ''),
        ('unit_price', 'decimal comma', 'unit_price', ',(\d\d?)$', '.\1'),
        ('unit_price', 'currency sign', 'unit_price', '\p{Sc}', '')
), cells AS ${raw_cells}, trials AS (
    SELECT
        field_name,
        repair,
        other.value AS example,
        own.value AS as_sent,
        regexp_replace(other.value, pattern, replacement, 'g') AS as_repaired
    FROM repairs
    JOIN cells AS own ON own.column_name = field_name
    JOIN cells AS other ON other.column_name = source AND other.staging_id = own.staging_id
), passing AS (
    -- Every text is staged in every field, with itself as the id, to see which rules it passes.
    WITH staging_customers AS (
        SELECT DISTINCT
            t AS staging_id, t AS first_name_raw, t AS last_name_raw, t AS email_raw,
            t AS phone_raw, t AS age_raw, t AS order_date_raw, t AS product_id_raw,
            t AS quantity_raw, t AS unit_price_raw
        FROM (SELECT unnest([as_sent, as_repaired]) AS t FROM trials)
    ), typed AS (
        SELECT
            staging_id,
            COLUMNS(['email', 'phone', 'age', 'order_date', 'product_id', 'unit_price'])::text
        FROM ${clean_contact_fields} JOIN ${type_order_fields} USING (staging_id)
    )
    SELECT field || ':' || staging_id AS entry
    FROM typed UNPIVOT (cleaned FOR field IN (COLUMNS(* EXCLUDE staging_id)))
), rescued AS (
    FROM trials
    SEMI JOIN passing AS later ON later.entry = field_name || ':' || as_repaired
    ANTI JOIN passing AS earlier ON earlier.entry = field_name || ':' || as_sent
)
SELECT field_name, repair, count(rescued.example) AS rescued_count, min(rescued.example) AS example
FROM repairs
LEFT JOIN rescued USING (field_name, repair)
GROUP BY ALL
