-- The page-view ids on several stored silver rows.
SELECT
    watch_id,
    count(*) AS row_count,
    count(DISTINCT user_id) AS visitors,
    count(DISTINCT (user_id, event_time, url)) AS versions,
    count(DISTINCT _processed_time) AS loads,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM silver_hits
GROUP BY watch_id
HAVING count(*) > 1
