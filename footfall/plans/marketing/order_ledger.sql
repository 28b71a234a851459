-- One row per order, with the revenue booked for it on all its hits.
SELECT
    param_order_id,
    event_time AS ordered_at,
    user_id,
    utm_source,
    utm_campaign,
    param_price AS amount,
    count(*) OVER one_order AS paid_hits,
    CAST(sum(param_price) OVER one_order AS DECIMAL(28, 2)) AS booked_revenue,
    CAST(booked_revenue - amount AS DECIMAL(28, 2)) AS overstated
FROM {{current_hits(silver_hits)}}
WHERE param_price > 0 AND param_order_id NOT IN ('', '0')
WINDOW one_order AS (PARTITION BY param_order_id)
QUALIFY row_number() OVER (one_order ORDER BY event_time, watch_id) = 1
