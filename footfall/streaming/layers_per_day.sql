-- Rows, visitors and amounts per layer and day once all waiting files are loaded.
SELECT
    layer,
    event_date,
    count(*) AS row_count,
    count(DISTINCT user_id) AS visitors,
    CAST(sum(param_price) AS DECIMAL(28, 2)) AS price_sum
FROM {{routed_landing_hits}}
GROUP BY layer, event_date
