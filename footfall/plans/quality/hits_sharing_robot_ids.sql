-- Each current hit with every robot row of bronze that has its page-view id.
SELECT
    watch_id,
    hit.user_id AS silver_user_id,
    robot.user_id AS bronze_user_id,
    is_robot,
    _ingestion_time
FROM {{current_hits(silver_hits)}} AS hit JOIN bronze_hits AS robot USING (watch_id)
WHERE is_robot <> 0
