-- Expired and kept rows per layer and month under three-year retention.
WITH stamped AS (
    SELECT 'silver' AS layer, event_date, _processed_time AS stamp FROM silver_hits
    UNION ALL
    SELECT 'quarantine', event_date, _ingestion_time FROM quarantine_hits
), judged AS (
    SELECT *, (stamp AT TIME ZONE 'UTC') + INTERVAL 3 YEAR > TIMESTAMP '2027-02-28 12:00:00' AS kept
    FROM stamped
)
SELECT
    layer,
    {{month_key(event_date)}} AS event_month,
    count(*) FILTER (NOT kept) AS expired_rows,
    count(*) FILTER (kept) AS kept_rows,
    min(stamp) FILTER (kept) AS oldest_kept
FROM judged
GROUP BY ALL
