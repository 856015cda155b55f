WITH sources AS (
    SELECT target.staging_id, original.staging_id AS copied_from
    FROM staging_customers AS target
    LEFT JOIN staging_customers AS original
        ON original.staging_id = if(target.staging_id % 250 = 0, target.staging_id - 124, NULL)
)
SELECT
    sources.*,
    raw.* EXCLUDE (staging_id, source_file, loaded_at) REPLACE (
        if(copied_from IS NULL, first_name_raw, ' ' || upper(trim(first_name_raw, ' ')) || ' ')
            AS first_name_raw,
        if(copied_from IS NULL, last_name_raw, lower(trim(last_name_raw, ' '))) AS last_name_raw
    )
FROM sources
JOIN staging_customers AS raw ON raw.staging_id = coalesce(copied_from, sources.staging_id)
