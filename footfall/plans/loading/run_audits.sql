-- For each run, what reached each layer in the five minutes before its audit.
WITH windows AS (
    SELECT *, audited_at - INTERVAL 300 SECOND AS since FROM load_runs
), counts AS (
    SELECT
        run_id,
        coalesce(nullif(file_name, ''), 'file_processed') AS file_name,
        (SELECT count(*) FROM bronze_hits
         WHERE _ingestion_time BETWEEN since AND audited_at) AS b_rows,
        (SELECT count(DISTINCT (user_id, event_time, url)) FROM silver_hits
         WHERE _processed_time BETWEEN since AND audited_at) AS s_rows,
        (SELECT count(*) FROM quarantine_hits
         WHERE _ingestion_time BETWEEN since AND audited_at) AS d_rows,
        audited_at
    FROM windows
)
SELECT * EXCLUDE (audited_at), audited_at AS processed_at FROM {{audit_figures(counts)}}
