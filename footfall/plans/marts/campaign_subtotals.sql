-- Totals of the current hits for every prefix of month, source, medium and campaign.
SELECT
    CAST(4 - bit_count(grouping(event_month, utm_source, utm_medium, utm_campaign)) AS INTEGER)
        AS grouped_by,
    event_month,
    utm_source,
    utm_medium,
    utm_campaign,
    count(DISTINCT user_id) AS unique_users,
    count(*) AS total_views,
    count(*) FILTER (is_not_bounce = 0) AS bounces,
    CAST(sum(param_price) AS DECIMAL(28, 2)) AS total_revenue,
    count(DISTINCT param_order_id) FILTER (param_order_id NOT IN ('', '0')) AS real_orders
FROM (SELECT *, {{month_key(event_date)}} AS event_month FROM {{current_hits(silver_hits)}})
GROUP BY ROLLUP (event_month, utm_source, utm_medium, utm_campaign)
HAVING count(*) > 0
