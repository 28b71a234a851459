-- What leaves quarantine per day when the region and resolution rules are waived.
WITH held AS (
    SELECT
        *,
        list_has_all(['region', 'resolution'], broken)
            AND is_robot = 0 AND is_mobile IN (0, 1) AS released,
        EXISTS (
            SELECT 1 FROM silver_hits AS s
            WHERE s.user_id = q.user_id AND s.event_time = q.event_time AND s.url = q.url
        ) AS in_silver
    FROM {{judged_hits(quarantine_hits)}} AS q
)
SELECT
    {{utc_day(event_time)}} AS event_day,
    count(*) FILTER (released) AS released_rows,
    count(*) FILTER (NOT released) AS remaining_rows,
    count(DISTINCT (user_id, event_time, url)) FILTER (released AND NOT in_silver) AS new_views
FROM held
GROUP BY event_day
