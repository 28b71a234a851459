-- Cost and last-touch revenue per campaign and day.
WITH entries AS (
    SELECT event_date, {{normalized_text(utm_source)}} AS utm_source,
        {{normalized_text(utm_campaign)}} AS utm_campaign, cost, NULL AS amount
    FROM ad_spend
    UNION ALL
    SELECT coalesce({{utc_day(touched_at)}}, {{utc_day(ordered_at)}}),
        utm_source, utm_campaign, NULL, amount
    FROM {{last_touches}}
), totals AS (
    SELECT
        event_date,
        coalesce(utm_source, '') AS utm_source,
        coalesce(utm_campaign, '') AS utm_campaign,
        CAST(coalesce(sum(cost), 0) AS DECIMAL(28, 2)) AS cost,
        count(amount) AS order_count,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM entries
    GROUP BY ALL
)
SELECT *, if(cost > 0, revenue / cost, NULL) AS return_on_spend FROM totals
