-- Each layer and the mart per day, before and after the requested visitors are erased.
WITH named AS (
    SELECT user_id FROM erasure_requests WHERE user_id <> 0
), stored AS (
    SELECT *, user_id NOT IN (FROM named) AS stays
    FROM (
        SELECT 'bronze' AS layer, event_date, user_id, param_price FROM bronze_hits
        UNION ALL SELECT 'silver', event_date, user_id, param_price FROM silver_hits
        UNION ALL SELECT 'quarantine', event_date, user_id, param_price FROM quarantine_hits
    )
), remaining AS (
    SELECT * FROM silver_hits ANTI JOIN named USING (user_id)
), figures AS (
    SELECT layer, event_date, count(*) AS hits_before, count(*) FILTER (stays) AS hits_after,
        count(DISTINCT user_id) FILTER (stays) AS visitors, sum(if(stays, param_price, 0)) AS revenue
    FROM stored
    GROUP BY ALL
    UNION ALL
    SELECT 'mart', event_date, total_views, 0, 0, 0 FROM {{mart_of(silver_hits)}}
    UNION ALL
    SELECT 'mart', event_date, 0, total_views, unique_users, total_revenue
    FROM {{mart_of(remaining)}}
)
SELECT
    layer,
    event_date,
    CAST(sum(hits_before) AS BIGINT) AS hits_before,
    CAST(sum(hits_after) AS BIGINT) AS hits_after,
    CAST(sum(visitors) AS BIGINT) AS visitors_after,
    CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue_after
FROM figures
GROUP BY ALL
