-- Each source's daily visitors against the median of that weekday in the four weeks before.
WITH daily AS (
    SELECT utm_source, event_date, count(DISTINCT user_id) AS visitors
    FROM (SELECT DISTINCT utm_source FROM silver_hits)
    CROSS JOIN (SELECT DISTINCT event_date FROM silver_hits)
    LEFT JOIN silver_hits USING (utm_source, event_date)
    GROUP BY utm_source, event_date
), compared AS (
    SELECT *, (
        SELECT if(count(*) = 4, median(earlier.visitors), NULL)
        FROM daily AS earlier
        WHERE earlier.utm_source = daily.utm_source
            AND daily.event_date - earlier.event_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM daily
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL OR baseline < 5 THEN 'unknown'
        WHEN visitors > 2 * baseline THEN 'spike'
        WHEN visitors < baseline / 2 THEN 'drop'
        ELSE 'normal'
    END AS status
FROM compared
