-- The current hit of each page-view id.
SELECT watch_id, user_id, event_time, url, is_not_bounce, param_price, _processed_time
FROM {{current_hits(silver_hits)}}
