WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER own IS NOT NULL
), entries AS MATERIALIZED (
    SELECT doc_id, count(*) OVER (PARTITION BY doc_id) AS size, run AS shingle FROM shingles
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS partner
    FROM entries AS own JOIN entries AS other USING (shingle)
    WHERE own.doc_id != other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
), reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM entries WHERE doc_id = texts.doc_id) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE doc_id = texts.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = texts.doc_id) AS n_links
FROM texts
