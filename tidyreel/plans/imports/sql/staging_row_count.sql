SELECT count(*) AS staging_row_count FROM staging_customers
