-- Distinct visitors per site over 1, 7 and 28 days, and new visitors.
WITH active AS (
    SELECT DISTINCT
        url_domain,
        user_id,
        event_date AS day,
        min(event_date) OVER (PARTITION BY url_domain, user_id) AS first_day
    FROM silver_hits
)
SELECT
    url_domain,
    event_date,
    count(DISTINCT user_id) FILTER (day = event_date) AS visitors_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS visitors_7d,
    count(DISTINCT user_id) AS visitors_28d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_visitors
FROM (SELECT DISTINCT url_domain, event_date FROM silver_hits) JOIN active USING (url_domain)
WHERE day BETWEEN event_date - 27 AND event_date
GROUP BY url_domain, event_date
