-- How soon the visitors whom each source first brought place their first order.
WITH visitors AS (
    SELECT
        first(utm_source ORDER BY event_time, utm_source) AS first_source,
        min(epoch(event_time)) FILTER (param_price > 0 AND param_order_id NOT IN ('', '0'))
            - min(epoch(event_time)) AS delay
    FROM silver_hits
    GROUP BY user_id
)
SELECT
    first_source,
    count(*) AS visitors,
    count(delay) AS buyers,
    count(*) FILTER (delay <= 3600) AS within_hour,
    count(*) FILTER (delay <= 86400) AS within_day,
    count(*) FILTER (delay <= 7 * 86400) AS within_week,
    avg(delay) / 86400 AS mean_days
FROM visitors
GROUP BY first_source
