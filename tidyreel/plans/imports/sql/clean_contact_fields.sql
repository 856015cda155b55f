WITH plain AS (
    SELECT
        staging_id,
        nullif(lower(trim(first_name_raw, ' ')), '') AS given,
        nullif(lower(trim(last_name_raw, ' ')), '') AS family,
        lower(trim(email_raw, ' ')) AS address,
        regexp_replace(phone_raw, '[^0-9]', '', 'g') AS digits
    FROM staging_customers
), titled AS (
    SELECT
        *,
        [
            array_to_string([
                if(regexp_matches(run, '[\pL\pN]'), upper(run[1]) || run[2:], run)
                FOR run IN regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]+')
            ], '')
            FOR name IN [given, family]
        ] AS cased
    FROM plain
)
SELECT
    staging_id,
    cased[1] AS first_name,
    cased[2] AS last_name,
    concat_ws(' ', cased[1], cased[2]) AS full_name,
    if(regexp_full_match(address, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'), address, NULL) AS email,
    if(length(digits) >= 10 AND digits[:-11] IN ('', '0', '90'), '+90' || digits[-10:], NULL) AS phone
FROM titled
