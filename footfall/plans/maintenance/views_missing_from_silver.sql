-- The accepted bronze views that silver lacks.
SELECT
    user_id,
    event_time,
    url,
    {{utc_day(event_time)}} AS event_date,
    first(watch_id ORDER BY _ingestion_time DESC, watch_id DESC) AS watch_id,
    max(_ingestion_time) AS _ingestion_time,
    count(*) AS bronze_rows
FROM {{judged_hits(bronze_hits)}} ANTI JOIN silver_hits USING (user_id, event_time, url)
WHERE accepted
GROUP BY user_id, event_time, url
