-- The share of each campaign's visitors who reach each goal.
WITH hits AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY utm_source, utm_campaign) AS all_visitors
    FROM {{current_hits(silver_hits)}}
)
SELECT
    utm_source,
    utm_campaign,
    goal_id,
    count(*) AS goal_hits,
    count(DISTINCT user_id) AS converted_visitors,
    all_visitors,
    converted_visitors / all_visitors AS conversion_rate
FROM hits, unnest(list_distinct(goals_reached)) AS goals(goal_id)
WHERE goal_id IS NOT NULL
GROUP BY utm_source, utm_campaign, goal_id, all_visitors
