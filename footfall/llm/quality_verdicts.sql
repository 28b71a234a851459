-- Each document's measures, and whether both it and its host pass. Sources are plain host names.
WITH measured AS (
    SELECT measures.*, nullif(lower(trim(source, ' ')), '') AS host
    FROM {{quality_measures}} AS measures JOIN documents USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (base_failed) AS failed
    FROM measured
    WHERE host IS NOT NULL
    GROUP BY host
), moments AS (
    SELECT count(*) - 1 AS freedom, sum(n) AS docs, sum(failed) / sum(n) AS mean FROM hosts
), prior AS (
    SELECT
        mean,
        (sum(n * (failed / n - mean) ^ 2) / (mean * (1 - mean)) - freedom)
            / (docs - sum(n ^ 2) / docs - freedom) AS correlation,
        greatest(1 / greatest(correlation, 1 / (docs + 1)) - 1, 2) AS strength
    FROM hosts, moments
    GROUP BY mean, freedom, docs
), rejected AS (
    SELECT host, (failed + mean * strength) / (n + strength) AS rate
    FROM hosts, prior
    WHERE rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > mean
)
SELECT measured.* EXCLUDE (host), NOT base_failed AND rate IS NULL AS kept
FROM measured LEFT JOIN rejected USING (host)
