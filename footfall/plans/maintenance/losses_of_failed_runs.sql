-- The rows of each run that fails the gate, and the views that removing them loses or reverts.
WITH counted AS (
    SELECT
        *,
        (SELECT count(*) FROM bronze_hits
         WHERE _ingestion_time BETWEEN started_at AND audited_at) AS bronze_rows,
        (SELECT count(*) FROM quarantine_hits
         WHERE _ingestion_time BETWEEN started_at AND audited_at) AS quarantine_rows
    FROM load_runs
), failed AS (
    SELECT * FROM counted
    WHERE round_even(quarantine_rows * 100 / nullif(bronze_rows, 0) * 100, 0) / 100 > 5
), owned AS (
    SELECT run_id, user_id, event_time, url, count(*) AS n, max(_processed_time) AS removed
    FROM silver_hits JOIN failed ON _processed_time BETWEEN started_at AND audited_at
    GROUP BY ALL
), remaining AS (
    SELECT user_id, event_time, url, max(_processed_time) AS kept
    FROM silver_hits ANTI JOIN failed ON _processed_time BETWEEN started_at AND audited_at
    GROUP BY ALL
)
SELECT
    run_id,
    bronze_rows,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS silver_rows,
    quarantine_rows,
    count(removed) FILTER (kept IS NULL) AS lost_views,
    count(*) FILTER (kept < removed) AS reverted_views
FROM failed LEFT JOIN owned USING (run_id) LEFT JOIN remaining USING (user_id, event_time, url)
GROUP BY ALL
