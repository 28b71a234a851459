-- The share of robots in each campaign's raw traffic.
WITH hits AS (
    SELECT
        {{normalized_text(utm_source)}} AS source,
        {{normalized_text(utm_campaign)}} AS campaign,
        user_id,
        max(is_robot) > 0 AS robot
    FROM bronze_hits
    GROUP BY source, campaign, watch_id, user_id, event_time
)
SELECT
    source AS utm_source,
    campaign AS utm_campaign,
    count(*) AS hits,
    count(*) FILTER (robot) AS robot_hits,
    count(DISTINCT user_id) FILTER (robot AND user_id <> 0) AS robot_visitors,
    robot_hits / count(*) AS robot_share
FROM hits
GROUP BY source, campaign
