-- How late hits arrive and how much history they touch, per day of loading.
WITH delays AS (
    SELECT
        {{utc_day(_ingestion_time)}} AS load_day,
        {{utc_day(event_time)}} AS day,
        CAST(epoch(_ingestion_time) - epoch(event_time) AS BIGINT) AS delay,
        event_date
    FROM bronze_hits
    WHERE epoch(event_time) >= 86400
)
SELECT
    load_day,
    count(*) AS row_count,
    count(*) FILTER (delay < 0) AS future_rows,
    count(*) FILTER (delay > 86400) AS late_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    count(DISTINCT day) AS days_touched,
    count(DISTINCT {{month_key(day)}}) AS months_touched,
    count(*) FILTER (event_date <> day) AS misdated_rows
FROM delays
GROUP BY load_day
