-- The share of invalid rows per origin and five minutes of loading.
SELECT
    _source_system,
    to_timestamp(floor(epoch(_ingestion_time) / 300) * 300) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (rejected) AS rejected_rows,
    round_even(rejected_rows * 100 / row_count * 100, 0) / 100 AS invalid_percent,
    invalid_percent > 5 AS alert
FROM {{judged_hits(bronze_hits)}}
GROUP BY _source_system, window_start
