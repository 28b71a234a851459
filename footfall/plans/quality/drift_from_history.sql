-- The total variation distance between each waiting file and bronze, per column.
WITH sent AS (
    SELECT file_name, column_name, value, count(*) AS n,
        n / sum(n) OVER (PARTITION BY file_name, column_name) AS p
    FROM {{conformed_hits}}
    UNPIVOT (value FOR column_name IN (os, user_agent, is_mobile, region_id, trafic_source_id))
    GROUP BY file_name, column_name, value
), history AS (
    SELECT column_name, value, count(*) / (SELECT count(*) FROM bronze_hits) AS q
    FROM bronze_hits
    UNPIVOT (value FOR column_name IN (os, user_agent, is_mobile, region_id, trafic_source_id))
    GROUP BY column_name, value
), history_per_file AS (
    SELECT * FROM (SELECT DISTINCT file_name FROM sent), history
)
SELECT
    file_name,
    column_name,
    sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2 AS distance,
    count(*) FILTER (q IS NULL) AS new_values,
    CAST(sum(if(q IS NULL, n, 0)) AS BIGINT) AS new_rows
FROM sent FULL JOIN history_per_file USING (file_name, column_name, value)
GROUP BY file_name, column_name
