-- The current hits with unsigned ids.
SELECT * REPLACE ({{unsigned_id(watch_id)}} AS watch_id, {{unsigned_id(user_id)}} AS user_id)
FROM {{current_hits(silver_hits)}}
