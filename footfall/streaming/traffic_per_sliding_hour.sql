-- Views and visitors per site in hours that start at every quarter hour.
SELECT
    url_domain,
    to_timestamp((floor(epoch(event_time) / 900) - back) * 900) AS window_start,
    count(DISTINCT (user_id, event_time, url)) AS views,
    count(DISTINCT user_id) AS visitors
FROM silver_hits, range(4) AS quarters(back)
GROUP BY url_domain, window_start
