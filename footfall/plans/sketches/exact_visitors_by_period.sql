-- The true distinct visitors per source and day, week and month.
SELECT
    utm_source,
    grain,
    CAST(date_trunc(grain, event_date) AS DATE) AS period_start,
    count(DISTINCT user_id) AS visitors
FROM silver_hits, unnest(['day', 'week', 'month']) AS grains(grain)
GROUP BY ALL
