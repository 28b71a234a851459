-- What an uninterrupted load stores for each file.
SELECT
    file_name,
    count(*) AS bronze_rows,
    count(*) FILTER (accepted) AS silver_rows,
    count(*) FILTER (rejected) AS quarantine_rows,
    CAST(1 AS BIGINT) AS audit_rows
FROM {{judged_landing_hits}}
GROUP BY file_name
