-- The plain forecast that the model has to beat: each site's mean daily views over 91 days.
SELECT
    url_domain,
    count(DISTINCT (user_id, event_time, url)) FILTER (event_date >= DATE '2024-03-04' - 91) / 91
        AS mean_views
FROM silver_hits
WHERE event_date < DATE '2024-03-04'
GROUP BY url_domain
