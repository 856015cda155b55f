WITH loads AS (
    SELECT source_file, loaded_at, min(staging_id) AS first_id, list(record ORDER BY record) AS records
    FROM (SELECT source_file, loaded_at, staging_id, [*COLUMNS('_raw$')] AS record FROM staging_customers)
    GROUP BY ALL
)
SELECT
    source_file,
    loaded_at,
    len(records) AS row_count,
    first_value(source_file) OVER same AS original_file,
    first_value(loaded_at) OVER same AS originally_loaded_at
FROM loads
WINDOW same AS (PARTITION BY records ORDER BY first_id)
QUALIFY row_number() OVER same > 1
