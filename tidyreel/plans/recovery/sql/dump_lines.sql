-- The data lines of all dump files, with their decoded fields and whether they are sound.
WITH layouts (folder, kinds) AS (
    -- Each table's column types in order; a question mark allows null.
    VALUES
        ('address', 'id text text? text text text text? text time'),
        ('film', 'id text text? int? text int fee int? money text? time list? list?'),
        ('film_actor', 'id id? text text time'),
        ('inventory', 'id id id time'),
        ('payment', 'id id id id money time'),
        ('rental', 'id time id id time? id time'),
        ('rental_customer', 'id id text text text? id flag day time? int?'),
        ('staff', 'id text text id text? id flag text time bytes? id? id?')
), decoded AS (
    SELECT
        folder,
        file_id,
        line_no,
        string_split(kinds, ' ') AS kinds,
        [
            if(field = '\N', NULL, array_to_string([
                CASE piece WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                    ELSE if(piece[1] = '\', piece[-1], piece) END
                FOR piece IN regexp_extract_all(field, '(?s)\\.?|[^\\]+')
            ], ''))
            FOR field IN string_split(line_text, chr(9))
        ] AS fields
    FROM raw_lines
    JOIN layouts USING (folder)
    QUALIFY NOT bool_or(line_text = '\.') OVER (PARTITION BY folder, file_id ORDER BY line_no)
)
SELECT
    folder,
    file_id,
    line_no,
    fields,
    len(fields) = len(kinds) AND list_bool_and([
        if(field IS NULL, kinds[i] LIKE '%?', CASE rtrim(kinds[i], '?')
            WHEN 'text' THEN true
            WHEN 'id' THEN field SIMILAR TO '-?\d+' AND try_cast(field AS bigint) IS NOT NULL
            WHEN 'int' THEN field SIMILAR TO '-?\d+' AND try_cast(field AS int) IS NOT NULL
            WHEN 'fee' THEN field SIMILAR TO '-?0*\d{1,2}(\.\d\d?)?'
            WHEN 'money' THEN field SIMILAR TO '-?0*\d{1,3}(\.\d\d?)?'
            WHEN 'flag' THEN field IN ('t', 'f')
            WHEN 'day' THEN length(field) = 10 AND try_cast(field AS date)::text = field
            WHEN 'time' THEN field SIMILAR TO '.{19}(\.\d{1,6})?'
                AND try_cast(field[:19] AS timestamp)::text = field[:19]
            WHEN 'bytes' THEN field SIMILAR TO '\\x([[:xdigit:]]{2})*'
            WHEN 'list' THEN field = '{}' OR field[-1] = '}'
                AND (field[:-2] || ',') SIMILAR TO '(?s)\{(("([^"\\]|\\.)*"|[^,{}"\\]+),)+'
        END) IS TRUE
        FOR field, i IN fields
    ]) AS sound
FROM decoded
