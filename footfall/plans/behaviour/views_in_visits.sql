-- Each distinct view with its page and the number of its visit.
WITH views AS (
    SELECT *, epoch(event_time) - epoch(lag(event_time) OVER in_order) AS pause
    FROM (SELECT DISTINCT user_id, event_time, url FROM silver_hits)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, url)
)
SELECT
    *,
    {{page_of(url)}} AS page,
    count(*) FILTER (pause IS NULL OR pause > 1800)
        OVER (PARTITION BY user_id ORDER BY event_time, url) AS visit_number
FROM views
