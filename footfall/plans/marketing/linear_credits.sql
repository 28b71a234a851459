-- Orders and revenue per campaign when the tagged arrivals before an order share it equally.
SELECT
    coalesce(utm_source, '') AS utm_source,
    coalesce(utm_campaign, '') AS utm_campaign,
    sum(share) AS credited_orders,
    sum(share * amount) AS credited_revenue
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY param_order_id) AS share FROM {{orders_with_touches}}
)
GROUP BY ALL
