-- Each buyer's grades from 1 to 5 for recency, frequency and spending.
WITH buyers AS (
    SELECT
        user_id,
        max(ordered_at) AS last_order_at,
        count(*) AS order_count,
        CAST(sum(amount) AS DECIMAL(28, 2)) AS spent,
        count(*) OVER () AS n
    FROM {{placed_orders}}
    GROUP BY user_id
)
SELECT
    * EXCLUDE (n),
    CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // n AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n AS INTEGER) AS spending_score
FROM buyers
