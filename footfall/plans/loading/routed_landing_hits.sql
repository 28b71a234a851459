-- Each landing row once per layer that it reaches, under the day that it has there.
WITH judged AS {{judged_landing_hits}}
SELECT 'bronze' AS layer, event_date, user_id, param_price FROM judged
UNION ALL
SELECT 'silver', {{utc_day(event_time)}}, user_id, param_price FROM judged WHERE accepted
UNION ALL
SELECT 'quarantine', event_date, user_id, param_price FROM judged WHERE rejected
