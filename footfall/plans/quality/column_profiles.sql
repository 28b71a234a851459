-- A profile of each integer and text column of bronze.
WITH as_text AS (
    SELECT CAST(
        COLUMNS(* EXCLUDE (event_date, event_time, goals_reached, param_price, _ingestion_time))
        AS VARCHAR
    )
    FROM bronze_hits
), counts AS (
    SELECT column_name, value, count(*) AS n
    FROM as_text UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    count(*) AS distinct_values,
    CAST(sum(if(value = if(column_type = 'VARCHAR', '', '0'), n, 0)) AS BIGINT) AS empty_rows,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_rows,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM counts JOIN (DESCRIBE bronze_hits) USING (column_name)
GROUP BY column_name
