-- Active visitors per weekly cohort, first source and week since the first visit.
WITH dated AS (
    SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week FROM silver_hits
), first_hits AS (
    SELECT user_id, week AS cohort_week, utm_source AS first_source
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_date, event_time, utm_source) = 1
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_source) AS cohort_size FROM first_hits
)
SELECT
    cohort_week,
    first_source,
    CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
    count(DISTINCT user_id) AS active_visitors,
    cohort_size,
    active_visitors / cohort_size AS retention
FROM dated JOIN members USING (user_id)
GROUP BY cohort_week, first_source, weeks_since, cohort_size
