-- Every view with the view that began its chain of referers.
WITH RECURSIVE views AS (
    SELECT user_id, event_time, url, referer, utm_source
    FROM silver_hits
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_time, url
        ORDER BY _processed_time DESC, referer DESC, utm_source DESC
    ) = 1
), children AS (
    SELECT *, (
        SELECT max(parent.event_time)
        FROM views AS parent
        WHERE parent.user_id = child.user_id AND parent.url = child.referer
            AND epoch(child.event_time) - epoch(parent.event_time) BETWEEN 1 AND 1800
    ) AS parent_time
    FROM views AS child
), chains(user_id, event_time, url, hops, root_time, root_url, root_source) AS (
    SELECT user_id, event_time, url, 0, event_time, url, utm_source
    FROM children
    WHERE parent_time IS NULL
    UNION ALL
    SELECT child.user_id, child.event_time, child.url, hops + 1, root_time, root_url, root_source
    FROM children AS child
    JOIN chains ON chains.user_id = child.user_id AND chains.url = child.referer
        AND chains.event_time = child.parent_time
)
SELECT * FROM chains
