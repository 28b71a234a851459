-- The cleaned values that have several raw spellings.
WITH raw AS (
    SELECT column_name, spelling, count(*) AS n
    FROM bronze_hits UNPIVOT (spelling FOR column_name IN (
        utm_source, utm_medium, utm_campaign, utm_content, utm_term,
        mobile_phone_model, search_phrase
    ))
    GROUP BY ALL
)
SELECT
    column_name,
    {{normalized_text(spelling)}} AS clean_value,
    count(*) AS spellings,
    CAST(sum(n) AS BIGINT) AS row_count,
    first(spelling ORDER BY n DESC, spelling) AS top_spelling
FROM raw
GROUP BY column_name, clean_value
HAVING count(*) > 1
