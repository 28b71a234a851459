-- Null and empty values per waiting file and sent column.
WITH emptiness AS (
    SELECT
        file_name,
        epoch(COLUMNS('^Event')) = 0,
        COLUMNS('^(MobilePhoneModel|UTM|Referer|SearchPhrase|URL|ParamOrderID)') = '',
        COLUMNS('^((Watch|User|Region|TraficSource)ID|OS|UserAgent|Is|MobilePhone$)') = 0,
        COLUMNS('^(Resolution|ParamPrice)') = 0,
        len(GoalsReached) = 0 AS GoalsReached
    FROM landing_hits
)
SELECT
    file_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(is_empty) AS null_rows,
    count(*) FILTER (is_empty) AS empty_rows,
    if(null_rows = 0, 'pass', 'fail') AS status
FROM emptiness UNPIVOT INCLUDE NULLS (is_empty FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
GROUP BY file_name, column_name
