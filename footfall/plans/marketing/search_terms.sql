-- Arrivals, visitors and bounces per word of search phrases and paid keywords.
WITH entries AS (
    SELECT * FROM {{current_hits(silver_hits)}} WHERE trafic_source_id <> -1
), phrases AS (
    SELECT *, 'search' AS origin, search_phrase AS phrase FROM entries
    UNION ALL
    SELECT *, 'paid', utm_term FROM entries
)
SELECT
    origin,
    term,
    count(*) AS hits,
    count(DISTINCT user_id) AS visitors,
    count(*) FILTER (is_not_bounce = 0) AS bounces
FROM phrases,
    unnest(list_distinct(regexp_split_to_array(lower(phrase), '[ \t\n\r\x{A0}]'))) AS terms(term)
WHERE term <> ''
GROUP BY origin, term
