-- The true number of raw rows of every visitor, url and referer.
SELECT column_name, item, count(*) AS row_count
FROM (SELECT CAST(user_id AS VARCHAR) AS user_id, url, referer FROM bronze_hits)
UNPIVOT (item FOR column_name IN (user_id, url, referer))
GROUP BY ALL
