-- Each waiting file's distinct page-view ids, and how many of them silver really holds.
SELECT
    file_name,
    count(DISTINCT nullif(WatchID, 0)) AS ids,
    count(DISTINCT nullif(watch_id, 0)) AS loaded
FROM landing_hits LEFT JOIN silver_hits ON WatchID = watch_id
GROUP BY file_name
