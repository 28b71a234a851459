-- Each visit, and whether any row of its views reports a purchase.
SELECT
    user_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(DISTINCT (event_time, url)) AS views,
    bool_or(list_contains(goals_reached, 103)) AS purchased
FROM silver_hits JOIN {{views_in_visits}} USING (user_id, event_time, url)
GROUP BY user_id, visit_number
