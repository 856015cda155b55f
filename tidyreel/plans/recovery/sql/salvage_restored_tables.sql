WITH RECURSIVE limits (folder, place, name, most) AS (
    VALUES
        ('address', 2, 'address', 50), ('address', 3, 'address2', 50), ('address', 4, 'district', 20),
        ('address', 5, 'city', 50), ('address', 6, 'country', 50), ('address', 7, 'postal_code', 10),
        ('address', 8, 'phone', 20), ('film', 2, 'title', 255), ('film', 4, 'release_year', NULL),
        ('film', 5, 'language_name', 20), ('film', 10, 'rating', NULL),
        ('film_actor', 3, 'first_name', 45), ('film_actor', 4, 'last_name', 45),
        ('rental_customer', 3, 'first_name', 45), ('rental_customer', 4, 'last_name', 45),
        ('rental_customer', 5, 'email', 50), ('staff', 2, 'first_name', 45),
        ('staff', 3, 'last_name', 45), ('staff', 5, 'email', 50), ('staff', 8, 'username', 16)
), links (folder, place, name, parent) AS (
    VALUES
        ('rental_customer', 6, 'address_id', 'address'), ('staff', 4, 'address_id', 'address'),
        ('staff', 12, 'store_address_id', 'address'), ('film_actor', 2, 'film_id', 'film'),
        ('inventory', 2, 'film_id', 'film'), ('rental', 3, 'inventory_id', 'inventory'),
        ('rental', 4, 'customer_id', 'rental_customer'), ('rental', 6, 'staff_id', 'staff'),
        ('payment', 2, 'customer_id', 'rental_customer'), ('payment', 3, 'staff_id', 'staff'),
        ('payment', 4, 'rental_id', 'rental')
), lines AS MATERIALIZED (
    SELECT
        folder, [file_id, line_no] AS line, fields,
        [try_cast(field AS bigint) FOR field IN fields] AS ids
    FROM ${dump_lines}
    WHERE sound
), bad_values AS (
    SELECT line, 'value' AS reason, list(name ORDER BY place) AS bad_columns
    FROM lines JOIN limits USING (folder)
    WHERE CASE name
        WHEN 'rating' THEN fields[place] NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
        WHEN 'release_year' THEN ids[place] NOT BETWEEN 1901 AND 2155
        ELSE length(fields[place]) > most END
    GROUP BY line
), repeats AS (
    SELECT line, 'primary_key' AS reason, []::text[] AS bad_columns
    FROM lines ANTI JOIN bad_values USING (line)
    QUALIFY line > min(line) OVER (PARTITION BY folder, ids[:if(folder = 'film_actor', 2, 1)])
), clashes AS (
    SELECT line, 'unique_key' AS reason, []::text[] AS bad_columns
    FROM lines ANTI JOIN bad_values USING (line) ANTI JOIN repeats USING (line)
    WHERE folder = 'rental' OR folder = 'staff' AND ids[11] IS NOT NULL
    QUALIFY line > min(line) OVER (PARTITION BY if(
        folder = 'staff', [ids[11]], [epoch_us(try_cast(fields[2] AS timestamp)), ids[3], ids[4]]
    ))
), faulty AS MATERIALIZED (
    FROM bad_values UNION ALL FROM repeats UNION ALL FROM clashes
), remaining AS MATERIALIZED (
    FROM lines ANTI JOIN faulty USING (line)
), pointers AS MATERIALIZED (
    SELECT line, folder, ids[1] AS own_id, place, name, parent, ids[place] AS id
    FROM remaining JOIN links USING (folder)
    WHERE id IS NOT NULL
), dangling AS (
    FROM pointers ANTI JOIN remaining ON remaining.folder = parent AND ids[1] = id
    UNION
    SELECT pointers.* FROM pointers
    JOIN dangling ON dangling.folder = pointers.parent AND dangling.own_id = pointers.id
)
SELECT folder AS table_name, line[1] AS file_id, line[2] AS line_no, ids[1] AS row_id, reason, bad_columns
FROM lines JOIN (
    FROM faulty UNION ALL SELECT line, 'reference', list(name ORDER BY place) FROM dangling GROUP BY line
) USING (line)
