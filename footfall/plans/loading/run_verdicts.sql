-- Each run's share of invalid rows and its status, over its window and over its own rows.
WITH ranges AS (
    SELECT run_id, 'window' AS scope, audited_at - INTERVAL 300 SECOND AS since, audited_at
    FROM load_runs
    UNION ALL
    SELECT run_id, 'own', started_at, audited_at FROM load_runs
), counts AS (
    SELECT
        run_id,
        scope,
        (SELECT count(*) FROM bronze_hits WHERE _ingestion_time BETWEEN since AND audited_at) AS b,
        (SELECT count(*) FROM quarantine_hits
         WHERE _ingestion_time BETWEEN since AND audited_at) AS d
    FROM ranges
), verdicts AS (
    SELECT
        run_id,
        scope,
        round_even(d * 100 / nullif(b, 0) * 100, 0) / 100 AS share,
        {{gate_status(share)}} AS status
    FROM counts
)
SELECT
    run_id,
    wide.share AS window_percent,
    wide.status AS window_status,
    own.share AS own_percent,
    own.status AS own_status,
    own.status = 'fail' AND wide.status <> 'fail' AS masked
FROM verdicts AS wide JOIN verdicts AS own USING (run_id)
WHERE wide.scope = 'window' AND own.scope = 'own'
