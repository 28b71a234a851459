-- The loads whose rows equal those of an earlier load.
WITH loads AS (
    SELECT loaded_at, count(*) AS row_count, list_sort(list(content)) AS contents
    FROM (
        SELECT
            _ingestion_time AS loaded_at,
            struct_pack(*COLUMNS(* EXCLUDE (_ingestion_time))) AS content
        FROM bronze_hits
    )
    GROUP BY loaded_at
)
SELECT
    loaded_at,
    min(loaded_at) OVER (PARTITION BY contents) AS first_loaded_at,
    row_count,
    (SELECT min(run_id) FROM load_runs WHERE loaded_at BETWEEN started_at AND audited_at) AS run_id
FROM loads
QUALIFY first_loaded_at < loaded_at
