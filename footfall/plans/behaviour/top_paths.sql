-- The hundred commonest three-page paths within visits.
WITH steps AS (
    SELECT * FROM {{views_in_visits}}
    QUALIFY page IS DISTINCT FROM
        lag(page) OVER (PARTITION BY user_id, visit_number ORDER BY event_time, url)
), paths AS (
    SELECT
        user_id,
        page AS first_page,
        lead(page) OVER visit AS second_page,
        lead(page, 2) OVER visit AS third_page
    FROM steps
    WINDOW visit AS (PARTITION BY user_id, visit_number ORDER BY event_time, url)
)
SELECT
    CAST(
        row_number() OVER (ORDER BY count(*) DESC, first_page, second_page, third_page) AS INTEGER
    ) AS place,
    first_page,
    second_page,
    third_page,
    count(*) AS occurrences,
    count(DISTINCT user_id) AS visitors
FROM paths
WHERE third_page IS NOT NULL
GROUP BY first_page, second_page, third_page
QUALIFY place <= 100
