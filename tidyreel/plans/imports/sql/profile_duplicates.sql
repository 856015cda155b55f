SELECT
    lower(trim(email_raw, ' ')) AS email_norm,
    regexp_replace(phone_raw, '[^0-9]', '', 'g') AS phone_digits,
    count(*) AS duplicate_count
FROM staging_customers
WHERE regexp_matches(email_raw, '[^ ]') AND regexp_matches(phone_raw, '[0-9]')
GROUP BY ALL
HAVING duplicate_count >= 2
