-- For each view, the row that wins when the waiting files are merged into silver.
WITH candidates AS (
    SELECT user_id, event_time, url, watch_id, file_name, NULL AS version
    FROM {{cleaned_landing_hits}}
    UNION ALL
    SELECT user_id, event_time, url, watch_id, NULL, _processed_time FROM silver_hits
)
SELECT
    * EXCLUDE (version),
    CASE
        WHEN count(version) OVER one_view = 0 THEN 'inserted'
        WHEN count(file_name) OVER one_view = 0 THEN 'kept'
        ELSE 'replaced'
    END AS outcome
FROM candidates
WINDOW one_view AS (PARTITION BY user_id, event_time, url)
QUALIFY row_number() OVER (
    one_view ORDER BY file_name DESC NULLS LAST, version DESC, watch_id DESC
) = 1
