WITH RECURSIVE contacts AS MATERIALIZED ${clean_contact_fields}, links AS (
    SELECT email AS here, phone AS there FROM contacts WHERE email || phone IS NOT NULL
    UNION
    SELECT phone, email FROM contacts WHERE email || phone IS NOT NULL
), reach (here, origin) AS (
    SELECT coalesce(email, phone), min(staging_id) FROM contacts GROUP BY ALL
    UNION
    SELECT there, origin FROM reach JOIN links USING (here)
), labelled AS (
    SELECT staging_id, coalesce(lowest, staging_id) AS cluster_id
    FROM contacts
    LEFT JOIN (SELECT here, min(origin) AS lowest FROM reach GROUP BY here)
        ON here = coalesce(email, phone)
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
