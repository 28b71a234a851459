-- Views, visitors, entries, exits and time spent per page.
WITH placed AS (
    SELECT
        *,
        row_number() OVER visit = 1 AS is_entry,
        epoch(lead(event_time) OVER visit) - epoch(event_time) AS stay
    FROM {{views_in_visits}}
    WINDOW visit AS (PARTITION BY user_id, visit_number ORDER BY event_time, url)
)
SELECT
    page,
    count(*) AS views,
    count(DISTINCT user_id) AS visitors,
    count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (stay IS NULL) AS exits,
    count(*) FILTER (is_entry AND stay IS NULL) AS single_view_visits,
    avg(stay) AS mean_seconds
FROM placed
GROUP BY page
