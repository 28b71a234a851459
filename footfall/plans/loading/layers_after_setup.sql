-- Old and new rows per layer and month once bronze is recreated and all landing rows are loaded.
WITH all_rows AS (
    SELECT layer, event_date, true AS added FROM {{routed_landing_hits}}
    UNION ALL
    SELECT 'silver', event_date, false FROM silver_hits
    UNION ALL
    SELECT 'quarantine', event_date, false FROM quarantine_hits
)
SELECT
    layer,
    {{month_key(event_date)}} AS event_month,
    count(*) FILTER (NOT added) AS kept_rows,
    count(*) FILTER (added) AS new_rows
FROM all_rows
GROUP BY ALL
