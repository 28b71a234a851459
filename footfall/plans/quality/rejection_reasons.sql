-- Each quarantined row with the rules that it breaks.
SELECT
    watch_id,
    user_id,
    event_time,
    _ingestion_time,
    coalesce(array_to_string(broken, ','), '') AS reasons,
    CAST(len(broken) AS INTEGER) AS reason_count
FROM {{judged_hits(quarantine_hits)}}
