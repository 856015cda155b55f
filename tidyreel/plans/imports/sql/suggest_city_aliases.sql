WITH misses AS (
    SELECT city_alias, count(*) AS row_count
    FROM ${standardize_cities}
    WHERE NOT matched AND city_alias != 'bilinmiyor'
    GROUP BY ALL
), measured AS (
    -- levenshtein counts bytes, so each character is first replaced by a one-byte code.
    SELECT
        misses.city_alias,
        known.city_alias AS suggested_alias,
        known.city_name AS suggested_city,
        known.city_alias || misses.city_alias AS alphabet,
        [
            array_to_string([chr(instr(alphabet, word[i + 1])::int) FOR i IN range(length(word))], '')
            FOR word IN [known.city_alias, misses.city_alias]
        ] AS coded,
        levenshtein(coded[1], coded[2])::int AS distance
    FROM misses
    JOIN dim_city_lookup AS known ON abs(length(known.city_alias) - length(misses.city_alias)) <= 2
)
SELECT city_alias, row_count, suggested_alias, suggested_city, distance
FROM misses
LEFT JOIN (FROM measured WHERE distance <= 2) USING (city_alias)
QUALIFY row_number() OVER (PARTITION BY city_alias ORDER BY distance, suggested_alias) = 1
