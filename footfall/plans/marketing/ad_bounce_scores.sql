-- The z-score of each ad's bounce rate against the other ads of its campaign.
WITH variants AS (
    SELECT
        utm_source,
        utm_campaign,
        utm_content,
        count(*) AS n,
        count(*) FILTER (is_not_bounce = 0) AS b,
        CAST(sum(n) OVER campaign - n AS BIGINT) AS m,
        CAST(sum(b) OVER campaign - b AS BIGINT) AS c,
        (b + c) / (n + m) AS p
    FROM {{current_hits(silver_hits)}}
    WHERE trafic_source_id <> -1 AND utm_campaign <> '' AND utm_content <> ''
    GROUP BY utm_source, utm_campaign, utm_content
    WINDOW campaign AS (PARTITION BY utm_source, utm_campaign)
)
SELECT
    utm_source,
    utm_campaign,
    utm_content,
    n AS entries,
    b AS bounces,
    m AS other_entries,
    c AS other_bounces,
    CASE WHEN m > 0 AND p NOT IN (0, 1)
        THEN (b / n - c / m) / sqrt(p * (1 - p) * (1 / n + 1 / m))
    END AS z_score
FROM variants
