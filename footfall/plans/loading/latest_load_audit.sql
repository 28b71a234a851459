-- The audit of all rows stamped from five minutes before bronze's last load on.
WITH clock AS (
    SELECT max(_ingestion_time) AS now, now - INTERVAL 300 SECOND AS since FROM bronze_hits
), counts AS (
    SELECT
        'on_demand' AS run_id,
        'file_processed' AS file_name,
        (SELECT count(*) FROM bronze_hits, clock WHERE _ingestion_time >= since) AS b_rows,
        (SELECT count(DISTINCT (user_id, event_time, url)) FROM silver_hits, clock
         WHERE _processed_time >= since) AS s_rows,
        (SELECT count(*) FROM quarantine_hits, clock WHERE _ingestion_time >= since) AS d_rows
)
SELECT *, (SELECT now FROM clock) AS processed_at, {{gate_status(invalid_percent)}} AS status
FROM {{audit_figures(counts)}}
