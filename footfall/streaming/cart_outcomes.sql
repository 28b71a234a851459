-- Each cart with the visitor's first purchase within an hour, and its status.
WITH carts AS (
    SELECT DISTINCT user_id, event_time AS carted_at
    FROM silver_hits
    WHERE list_contains(goals_reached, 101)
), matched AS (
    SELECT *, (
        SELECT min(event_time)
        FROM silver_hits AS hit
        WHERE hit.user_id = carts.user_id AND list_contains(goals_reached, 103)
            AND epoch(event_time) - epoch(carted_at) BETWEEN 0 AND 3600
    ) AS bought_at
    FROM carts
)
SELECT
    *,
    CASE
        WHEN bought_at IS NOT NULL THEN 'bought'
        WHEN (SELECT epoch(max(event_time)) FROM silver_hits) > epoch(carted_at) + 3600
            THEN 'abandoned'
        ELSE 'open'
    END AS status
FROM matched
