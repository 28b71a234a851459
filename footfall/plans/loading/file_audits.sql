-- The audit figures and gate status of each waiting Parquet file.
WITH counts AS (
    SELECT
        file_name,
        count(event_time) AS b_rows,
        count(DISTINCT (user_id, event_time, url)) FILTER (accepted) AS s_rows,
        count(*) FILTER (rejected) AS d_rows
    FROM landing_files LEFT JOIN {{judged_landing_hits}} USING (file_name)
    WHERE ends_with(file_name, '.parquet')
    GROUP BY file_name
)
SELECT *, {{gate_status(invalid_percent)}} AS status FROM {{audit_figures(counts)}}
