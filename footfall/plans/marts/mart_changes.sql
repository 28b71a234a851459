-- The mart rows that the loads since the last refresh insert, update or delete.
WITH earlier_loads AS (
    SELECT * FROM silver_hits WHERE _processed_time < TIMESTAMPTZ '2024-03-11 00:00:00+00'
), old_mart AS {{mart_of(earlier_loads)}}, new_mart AS {{mart_of(silver_hits)}}
SELECT changed.*, if(old_mart.total_views IS NULL, 'insert', 'update') AS change_kind
FROM (SELECT * FROM new_mart EXCEPT SELECT * FROM old_mart) AS changed
LEFT JOIN old_mart USING (event_date, utm_source, utm_medium, utm_campaign)
UNION ALL BY NAME
SELECT event_date, utm_source, utm_medium, utm_campaign, 'delete' AS change_kind
FROM old_mart ANTI JOIN new_mart USING (event_date, utm_source, utm_medium, utm_campaign)
