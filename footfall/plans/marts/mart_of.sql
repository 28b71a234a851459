-- The daily marketing mart of some silver rows.
WITH mart_input AS (SELECT * FROM $input), tagged AS (
    SELECT * REPLACE (
        {{normalized_text(utm_source)}} AS utm_source,
        {{normalized_text(utm_medium)}} AS utm_medium,
        {{normalized_text(utm_campaign)}} AS utm_campaign
    )
    FROM {{current_hits(mart_input)}}
)
SELECT
    event_date,
    utm_source,
    utm_medium,
    utm_campaign,
    count(DISTINCT user_id) AS unique_users,
    count(*) AS total_views,
    CAST(sum(param_price) AS DECIMAL(28, 2)) AS total_revenue,
    count(DISTINCT param_order_id) AS total_orders,
    round_even(count(*) FILTER (is_not_bounce = 0) / count(*) * 100 * 100, 0) / 100 AS bounce_rate
FROM tagged
GROUP BY ALL
