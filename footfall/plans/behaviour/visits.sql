-- One row per visit.
SELECT
    user_id,
    visit_number,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    CAST(epoch(ended_at) - epoch(started_at) AS BIGINT) AS duration_seconds,
    count(*) AS views,
    first(url ORDER BY event_time, url) AS entry_url,
    last(url ORDER BY event_time, url) AS exit_url
FROM {{views_in_visits}}
GROUP BY user_id, visit_number
