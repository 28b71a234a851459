-- Each day's figures from the rows loaded by 06:00 on the next day, and from all rows.
WITH days AS (
    SELECT DISTINCT event_date AS report FROM silver_hits
), newest AS (
    SELECT report, stored.*
    FROM days JOIN silver_hits AS stored ON epoch(_processed_time) <= epoch(report) + 30 * 3600
    QUALIFY row_number() OVER (
        PARTITION BY report, user_id, event_time, url ORDER BY _processed_time DESC, stored DESC
    ) = 1
), latest AS (
    SELECT * FROM newest
    QUALIFY row_number() OVER (
        PARTITION BY report, watch_id ORDER BY event_time DESC, _processed_time DESC, newest DESC
    ) = 1
), counted AS (
    SELECT event_date, param_price, true AS is_first FROM latest WHERE event_date = report
    UNION ALL
    SELECT event_date, param_price, false FROM {{current_hits(silver_hits)}}
)
SELECT
    report AS event_date,
    count(*) FILTER (is_first) AS first_views,
    CAST(coalesce(sum(param_price) FILTER (is_first), 0) AS DECIMAL(28, 2)) AS first_revenue,
    count(*) FILTER (NOT is_first) AS final_views,
    CAST(coalesce(sum(param_price) FILTER (NOT is_first), 0) AS DECIMAL(28, 2)) AS final_revenue
FROM days LEFT JOIN counted ON counted.event_date = report
GROUP BY report
