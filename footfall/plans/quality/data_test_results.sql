-- The violations of each of the four tests of the current hits.
WITH hits AS {{current_hits(silver_hits)}}, tests(test_name, violations) AS (
    SELECT 'not_null_event_date', count(*) FROM hits WHERE event_date IS NULL
    UNION ALL
    SELECT 'not_null_watch_id', count(*) FROM hits WHERE watch_id IS NULL
    UNION ALL
    SELECT 'unique_watch_id', count(*)
    FROM (SELECT watch_id FROM hits GROUP BY watch_id HAVING count(watch_id) > 1)
    UNION ALL
    SELECT 'no_robots', count(*) FROM {{hits_sharing_robot_ids}}
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status FROM tests
