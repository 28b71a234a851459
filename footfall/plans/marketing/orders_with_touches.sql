-- Each order with each of the buyer's tagged arrivals in the thirty days before it, if any.
WITH touches AS (
    SELECT DISTINCT user_id, event_time AS touched_at, utm_source, utm_campaign
    FROM silver_hits
    WHERE utm_source <> '' AND trafic_source_id <> -1
)
SELECT placed.*, touched_at, utm_source, utm_campaign
FROM {{placed_orders}} AS placed
LEFT JOIN touches ON touches.user_id = placed.user_id
    AND epoch(ordered_at) - epoch(touched_at) BETWEEN 0 AND 2592000
