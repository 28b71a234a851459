-- The twenty outside domains that send each site the most visitors.
WITH arrivals AS (
    SELECT *, {{site_name(url_domain)}} AS site, {{site_name(referer_domain)}} AS referrer
    FROM silver_hits
), counts AS (
    SELECT
        site,
        referrer,
        count(DISTINCT user_id) AS visitors,
        count(DISTINCT (user_id, event_time, url)) AS views
    FROM arrivals
    WHERE site <> '' AND referrer NOT IN ('', site)
    GROUP BY site, referrer
)
SELECT
    site,
    CAST(
        row_number() OVER (PARTITION BY site ORDER BY visitors DESC, views DESC, referrer)
        AS INTEGER
    ) AS place,
    referrer,
    visitors,
    views
FROM counts
QUALIFY place <= 20
