-- All landing rows as bronze stores them.
SELECT
    * EXCLUDE (file_name),
    TIMESTAMPTZ '2024-05-14 00:00:00+00' AS _ingestion_time,
    'MinIO S3' AS _source_system
FROM {{conformed_hits}}
