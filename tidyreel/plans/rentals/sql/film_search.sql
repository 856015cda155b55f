WITH terms AS (
    SELECT
        *,
        len(positions) AS hits,
        count(*) OVER (PARTITION BY term) AS holders,
        (SELECT count(*) FROM film) AS films,
        sum(hits) OVER (PARTITION BY film_id) / sum(hits) OVER () AS share_of_text
    FROM ${fulltext_terms}
)
SELECT
    film_id,
    title,
    count(*)::int AS matched_terms,
    sum(
        ln(1 + (films - holders + 0.5) / (holders + 0.5))
        * 2.2 * hits / (hits + 1.2 * (0.25 + 0.75 * share_of_text * films))
    ) AS score,
    list_has_any(
        first([place + 1 FOR place IN positions]) FILTER (term = 'lighthouse'),
        first(positions) FILTER (term = 'keeper')
    ) IS TRUE AS has_phrase
FROM terms
JOIN film USING (film_id)
WHERE term IN ('lighthouse', 'keeper', 'storm')
GROUP BY film_id, title
