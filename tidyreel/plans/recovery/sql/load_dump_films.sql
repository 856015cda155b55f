WITH films AS (
    SELECT
        *,
        [
            [
                if(item[1] = '"', regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g'), nullif(item, 'NULL'))
                FOR item IN regexp_extract_all(literal[2:-2], '(?s)"([^"\\]|\\.)*"|[^,]+')
            ]
            FOR literal IN fields[12:13]
        ] AS lists
    FROM ${dump_lines}
    WHERE folder = 'film' AND sound
)
SELECT
    file_id, line_no, fields[1]::bigint AS film_id, fields[2] AS title, fields[3] AS description,
    fields[4]::int AS release_year, fields[5] AS language_name, fields[6]::int AS rental_duration,
    fields[7]::decimal(4, 2) AS rental_rate, fields[8]::int AS film_length,
    fields[9]::decimal(5, 2) AS replacement_cost, fields[10] AS rating,
    fields[11]::timestamp AS last_update, lists[1] AS special_features, lists[2] AS categories
FROM films
