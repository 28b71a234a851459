-- The true visitors of either and of both sources, for each pair of sources.
WITH sources AS (
    SELECT utm_source AS name, list(DISTINCT user_id) AS ids
    FROM silver_hits
    WHERE utm_source <> ''
    GROUP BY name
)
SELECT
    a.name AS source_a,
    b.name AS source_b,
    list_unique(a.ids || b.ids) AS either_visitors,
    len(list_intersect(a.ids, b.ids)) AS shared_visitors
FROM sources AS a JOIN sources AS b ON a.name < b.name
