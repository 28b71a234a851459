-- Each order with the buyer's last tagged arrival in the thirty days before it.
SELECT * FROM {{orders_with_touches}}
QUALIFY row_number() OVER (
    PARTITION BY param_order_id ORDER BY touched_at DESC, utm_source DESC, utm_campaign DESC
) = 1
