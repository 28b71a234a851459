-- Of the newest row of each view, the latest per page-view id; on a tie the greatest row.
WITH all_versions AS (SELECT * FROM $input)
SELECT * FROM {{newest_versions(all_versions)}} AS newest
QUALIFY row_number() OVER (
    PARTITION BY watch_id ORDER BY event_time DESC, _processed_time DESC, newest DESC
) = 1
