-- Landing rows under their stored names and types, with empty values for nulls.
SELECT
    coalesce(EventDate, DATE '1970-01-01') AS event_date,
    coalesce(EventTime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS event_time,
    coalesce(WatchID, 0) AS watch_id,
    coalesce(UserID, 0) AS user_id,
    coalesce(RegionID, 0) AS region_id,
    coalesce(OS, 0) AS os,
    coalesce(UserAgent, 0) AS user_agent,
    coalesce(IsMobile, 0) AS is_mobile,
    coalesce(MobilePhone, 0) AS mobile_phone,
    coalesce(MobilePhoneModel, '') AS mobile_phone_model,
    coalesce(ResolutionWidth, 0) AS resolution_width,
    coalesce(ResolutionHeight, 0) AS resolution_height,
    coalesce(IsRobot, 0) AS is_robot,
    coalesce(TraficSourceID, 0) AS trafic_source_id,
    coalesce(UTMSource, '') AS utm_source,
    coalesce(UTMMedium, '') AS utm_medium,
    coalesce(UTMCampaign, '') AS utm_campaign,
    coalesce(UTMContent, '') AS utm_content,
    coalesce(UTMTerm, '') AS utm_term,
    coalesce(Referer, '') AS referer,
    coalesce(RefererDomain, '') AS referer_domain,
    coalesce(SearchPhrase, '') AS search_phrase,
    coalesce(URL, '') AS url,
    coalesce(URLDomain, '') AS url_domain,
    coalesce(IsNotBounce, 0) AS is_not_bounce,
    coalesce([coalesce(goal, 0) FOR goal IN GoalsReached], []) AS goals_reached,
    coalesce(ParamOrderID, '') AS param_order_id,
    CAST(coalesce(ParamPrice, 0) AS DECIMAL(18, 2)) AS param_price,
    file_name
FROM landing_hits
