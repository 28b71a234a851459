-- The visitors with at least ten views in some minute.
WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch(event_time) RANGE 59 PRECEDING
    ) AS burst
    FROM (SELECT DISTINCT user_id, event_time, url FROM silver_hits)
)
SELECT
    user_id,
    max(burst) AS peak_views,
    first(event_time ORDER BY burst DESC, event_time) AS peak_at,
    count(*) FILTER (burst >= 10) AS fast_views,
    count(*) AS total_views
FROM bursts
GROUP BY user_id
HAVING max(burst) >= 10
