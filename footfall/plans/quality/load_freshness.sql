-- How recently and how regularly each origin has fed each layer.
WITH stamps(layer, _source_system, stamp) AS (
    SELECT 'bronze', _source_system, _ingestion_time FROM bronze_hits
    UNION ALL
    SELECT 'silver', _source_system, _processed_time FROM silver_hits
    UNION ALL
    SELECT 'quarantine', _source_system, _ingestion_time FROM quarantine_hits
), pauses AS (
    SELECT *, epoch(stamp) - epoch(lag(stamp) OVER feed) AS pause
    FROM stamps
    WINDOW feed AS (PARTITION BY layer, _source_system ORDER BY stamp)
)
SELECT
    layer,
    _source_system,
    count(DISTINCT stamp) AS loads,
    count(*) AS row_count,
    max(stamp) AS last_loaded_at,
    CAST(nullif(max(pause), 0) AS BIGINT) AS longest_pause,
    CAST((SELECT epoch(max(stamp)) FROM stamps) - epoch(max(stamp)) AS BIGINT) AS seconds_behind,
    (SELECT epoch(max(stamp)) FROM stamps) - epoch(max(stamp)) > 86400 AS is_stale
FROM pauses
GROUP BY layer, _source_system
