WITH named AS (
    SELECT DISTINCT full_name, email
    FROM ${clean_contact_fields}
    WHERE first_name || last_name || email IS NOT NULL
)
SELECT full_name, a.email AS email_a, b.email AS email_b, levenshtein(a.email, b.email)::int AS distance
FROM named AS a
JOIN named AS b USING (full_name)
WHERE a.email < b.email AND distance <= 2
