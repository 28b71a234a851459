-- Conformed rows with the rules that they break and the layer that they are bound for.
SELECT
    *,
    len(broken) > 0 AS rejected,
    len(broken) = 0 AND is_robot = 0 AND is_mobile IN (0, 1) AS accepted
FROM (
    SELECT *, [name FOR name IN [
        if(is_robot > 0, 'robot', NULL),
        if(region_id = 0, 'region', NULL),
        if(user_id = 0, 'user', NULL),
        if(watch_id = 0, 'watch', NULL),
        if(epoch(event_time) < 86400, 'epoch', NULL),
        if(url = '', 'url', NULL),
        if(trafic_source_id NOT BETWEEN -1 AND 10, 'traffic_source', NULL),
        if(is_not_bounce NOT BETWEEN 0 AND 1, 'bounce_flag', NULL),
        if(param_price < 0, 'price', NULL),
        if(param_price > 0 AND param_order_id IN ('', '0'), 'order', NULL),
        if(is_mobile = 1 AND (mobile_phone = 0 OR mobile_phone_model = ''), 'device', NULL),
        if(least(resolution_width, resolution_height) < 11, 'resolution', NULL)
    ] IF name IS NOT NULL] AS broken
    FROM $input
)
