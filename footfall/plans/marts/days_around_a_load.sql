-- Bronze rows, staged rows and their robot matches per day, before and after the files are loaded.
WITH phases AS (
    SELECT unnest(['before', 'after']) AS phase
), bronze AS (
    SELECT phase, event_date, watch_id, is_robot FROM bronze_hits, phases
    UNION ALL
    SELECT 'after', event_date, watch_id, is_robot FROM {{conformed_hits}}
), silver AS (
    SELECT phase, event_date, event_time, watch_id, user_id, url, _processed_time, NULL AS file_name
    FROM silver_hits, phases
    UNION ALL
    SELECT 'after', event_date, event_time, watch_id, user_id, url, NULL, file_name
    FROM {{cleaned_landing_hits}}
), views AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (
        PARTITION BY phase, user_id, event_time, url
        ORDER BY file_name DESC NULLS LAST, _processed_time DESC, event_date DESC, watch_id DESC
    ) = 1
), staged AS (
    SELECT * FROM views
    QUALIFY row_number() OVER (
        PARTITION BY phase, watch_id
        ORDER BY event_time DESC, file_name DESC NULLS LAST, _processed_time DESC, event_date DESC
    ) = 1
), facts AS (
    SELECT phase, event_date, 'bronze' AS kind FROM bronze
    UNION ALL
    SELECT phase, event_date, 'staged' FROM staged
    UNION ALL
    SELECT phase, staged.event_date, 'pair' FROM staged JOIN bronze USING (phase, watch_id)
    WHERE is_robot <> 0
)
SELECT
    phase,
    event_date,
    count(*) FILTER (kind = 'bronze') AS bronze_rows,
    count(*) FILTER (kind = 'staged') AS staged_rows,
    staged_rows AS mart_views,
    count(*) FILTER (kind = 'pair') AS robot_pairs
FROM facts
GROUP BY phase, event_date
