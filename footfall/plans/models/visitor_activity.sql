-- The four counts by which visitors are segmented.
SELECT
    user_id,
    count(DISTINCT (event_time, url)) AS views,
    count(DISTINCT event_date) AS active_days,
    count(DISTINCT event_time) FILTER (list_contains(goals_reached, 101)) AS carts,
    count(DISTINCT param_order_id) FILTER (param_price > 0) AS order_count
FROM silver_hits
GROUP BY user_id
