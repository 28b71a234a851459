-- The accepted landing rows as silver stores them, with their file name instead of stamps.
SELECT * EXCLUDE (is_robot, broken, rejected, accepted) REPLACE (
    {{utc_day(event_time)}} AS event_date,
    {{normalized_text(mobile_phone_model)}} AS mobile_phone_model,
    CAST(trafic_source_id AS TINYINT) AS trafic_source_id,
    {{normalized_text(utm_source)}} AS utm_source,
    {{normalized_text(utm_medium)}} AS utm_medium,
    {{normalized_text(utm_campaign)}} AS utm_campaign,
    {{normalized_text(utm_content)}} AS utm_content,
    {{normalized_text(utm_term)}} AS utm_term,
    {{url_host(referer)}} AS referer_domain,
    {{normalized_text(search_phrase)}} AS search_phrase,
    {{url_host(url)}} AS url_domain
)
FROM {{judged_landing_hits}}
WHERE accepted
