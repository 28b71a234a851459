-- The size of each layer, and silver and quarantine as percentages of bronze.
SELECT
    *,
    silver_rows / nullif(bronze_rows, 0) * 100 AS silver_percent,
    quarantine_rows / nullif(bronze_rows, 0) * 100 AS quarantine_percent
FROM (
    SELECT
        (SELECT count(*) FROM bronze_hits) AS bronze_rows,
        (SELECT count(*) FROM silver_hits) AS silver_rows,
        (SELECT count(*) FROM quarantine_hits) AS quarantine_rows
)
