-- Each order's time, buyer and amount.
SELECT param_order_id, event_time AS ordered_at, user_id, param_price AS amount
FROM silver_hits
WHERE param_price > 0 AND param_order_id NOT IN ('', '0')
QUALIFY row_number() OVER (
    PARTITION BY param_order_id
    ORDER BY event_time, _processed_time DESC, user_id DESC, param_price DESC
) = 1
