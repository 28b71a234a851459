-- Each week's ten best campaigns by revenue.
WITH weeks AS (
    SELECT
        CAST(date_trunc('week', event_date) AS DATE) AS week_start,
        utm_source,
        utm_campaign,
        CAST(sum(param_price) AS DECIMAL(28, 2)) AS revenue,
        count(*) AS views
    FROM {{current_hits(silver_hits)}}
    WHERE utm_campaign <> ''
    GROUP BY ALL
), weeks_after AS (
    SELECT week_start + 7 AS week_start, utm_source, utm_campaign, revenue AS before FROM weeks
)
SELECT
    week_start,
    CAST(
        row_number() OVER (week ORDER BY revenue DESC, views DESC, utm_source, utm_campaign)
        AS INTEGER
    ) AS place,
    utm_source,
    utm_campaign,
    revenue,
    views,
    CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER week, 0) AS revenue_share,
    CAST(coalesce(before, 0) AS DECIMAL(28, 2)) AS previous_revenue
FROM weeks LEFT JOIN weeks_after USING (week_start, utm_source, utm_campaign)
WINDOW week AS (PARTITION BY week_start)
QUALIFY place <= 10
