-- Bronze rows per month before and after loading the first waiting file.
WITH chosen AS (
    SELECT min(file_name) AS name FROM landing_files WHERE ends_with(file_name, '.parquet')
), all_rows AS (
    SELECT event_date, false AS added FROM bronze_hits
    UNION ALL
    SELECT event_date, true FROM {{conformed_hits}} WHERE file_name = (SELECT name FROM chosen)
)
SELECT
    {{month_key(event_date)}} AS event_month,
    (SELECT name FROM chosen) AS file_name,
    count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after
FROM all_rows
GROUP BY event_month
