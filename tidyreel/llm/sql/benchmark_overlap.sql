WITH texts AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), runs AS MATERIALIZED (
    SELECT
        *,
        list(word) OVER (
            PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS run
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), tests AS (
    SELECT id::text AS item, run AS test, len(run) AS width
    FROM runs
    WHERE is_item AND (place = 1 OR len(run) = 10)
), hits AS (
    SELECT id, item, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, run[:width] AS test FROM runs, (SELECT DISTINCT width FROM tests))
    JOIN tests USING (test, width)
    WHERE NOT is_item
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY 1, 2
