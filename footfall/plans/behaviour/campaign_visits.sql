-- The length and outcome of visits, per campaign of their first view.
WITH visits AS (
    SELECT
        first(utm_source ORDER BY event_time, url) AS utm_source,
        first(utm_campaign ORDER BY event_time, url) AS utm_campaign,
        count(*) AS views,
        max(epoch(event_time)) - min(epoch(event_time)) AS seconds,
        max(param_price) > 0 AS paid
    FROM {{newest_versions(silver_hits)}} JOIN {{views_in_visits}} USING (user_id, event_time, url)
    GROUP BY user_id, visit_number
)
SELECT
    utm_source,
    utm_campaign,
    count(*) AS visits,
    count(*) FILTER (views = 1) AS single_view_visits,
    count(*) FILTER (paid) AS paying_visits,
    avg(views) AS mean_views,
    avg(seconds) AS mean_seconds
FROM visits
GROUP BY utm_source, utm_campaign
