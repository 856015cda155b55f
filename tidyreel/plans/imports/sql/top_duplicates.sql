SELECT (row_number() OVER (ORDER BY duplicate_count DESC, email_norm, phone_digits))::int AS place, *
FROM ${profile_duplicates}
QUALIFY place <= 10
