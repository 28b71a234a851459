-- All order amounts of each month.
SELECT {{month_key(day)}} AS order_month, list(amount) AS amounts
FROM (SELECT amount, {{utc_day(ordered_at)}} AS day FROM {{placed_orders}})
GROUP BY order_month
