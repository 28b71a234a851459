-- What bronze implies for silver and quarantine against what they hold, per hour of loading.
WITH expected AS (
    SELECT
        floor(epoch(_ingestion_time) / 3600) AS hour,
        count(*) AS loaded,
        count(DISTINCT (user_id, event_time, url)) FILTER (accepted) AS valid,
        count(*) FILTER (rejected) AS invalid
    FROM {{judged_hits(bronze_hits)}}
    GROUP BY hour
), silver AS (
    SELECT
        floor(epoch(_processed_time) / 3600) AS hour,
        count(DISTINCT (user_id, event_time, url)) AS n
    FROM silver_hits
    GROUP BY hour
), quarantine AS (
    SELECT floor(epoch(_ingestion_time) / 3600) AS hour, count(*) AS n
    FROM quarantine_hits
    GROUP BY hour
)
SELECT
    to_timestamp(hour * 3600) AS load_hour,
    coalesce(loaded, 0) AS bronze_rows,
    coalesce(valid, 0) AS expected_silver,
    coalesce(silver.n, 0) AS stored_silver,
    coalesce(invalid, 0) AS expected_quarantine,
    coalesce(quarantine.n, 0) AS stored_quarantine,
    CASE
        WHEN bronze_rows = 0 THEN 'no_bronze'
        WHEN expected_silver = stored_silver AND expected_quarantine = stored_quarantine THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM expected FULL JOIN silver USING (hour) FULL JOIN quarantine USING (hour)
