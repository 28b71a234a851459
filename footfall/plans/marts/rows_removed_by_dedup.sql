-- Rows and revenue per day that are replaced, superseded and current.
WITH newest AS {{newest_versions(silver_hits)}}, latest AS {{current_hits(silver_hits)}}, fates AS (
    SELECT *, 'replaced' AS fate FROM (FROM silver_hits EXCEPT ALL FROM newest)
    UNION ALL
    SELECT *, 'superseded' FROM (FROM newest EXCEPT ALL FROM latest)
    UNION ALL
    SELECT *, 'current' FROM latest
)
SELECT
    event_date,
    count(*) AS stored_rows,
    count(*) FILTER (fate = 'replaced') AS replaced_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'current') AS current_rows,
    CAST(sum(if(fate = 'replaced', param_price, 0)) AS DECIMAL(28, 2)) AS replaced_revenue,
    CAST(sum(if(fate = 'superseded', param_price, 0)) AS DECIMAL(28, 2)) AS superseded_revenue,
    CAST(sum(if(fate = 'current', param_price, 0)) AS DECIMAL(28, 2)) AS current_revenue
FROM fates
GROUP BY event_date
