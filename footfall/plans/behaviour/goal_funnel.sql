-- Per site, the visitors who go from cart to checkout to purchase within a day.
WITH goals AS (
    SELECT DISTINCT url_domain, user_id, epoch(event_time) AS second, unnest(goals_reached) AS goal
    FROM silver_hits
), attempts AS (
    SELECT
        a.url_domain,
        a.user_id AS carted,
        b.user_id AS checked_out,
        c.user_id AS purchased
    FROM goals AS a
    LEFT JOIN goals AS b ON b.url_domain = a.url_domain AND b.user_id = a.user_id
        AND b.goal = 102 AND b.second BETWEEN a.second AND a.second + 86400
    LEFT JOIN goals AS c ON c.url_domain = a.url_domain AND c.user_id = a.user_id
        AND c.goal = 103 AND c.second BETWEEN b.second AND a.second + 86400
    WHERE a.goal = 101
)
SELECT
    url_domain,
    count(DISTINCT user_id) AS visitors,
    count(DISTINCT carted) AS carted,
    count(DISTINCT checked_out) AS checked_out,
    count(DISTINCT purchased) AS purchased
FROM (SELECT url_domain, user_id FROM silver_hits UNION ALL BY NAME SELECT * FROM attempts)
GROUP BY url_domain
