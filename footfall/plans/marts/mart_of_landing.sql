-- The daily marketing mart of the waiting files; a later file name is a later version.
WITH loaded AS (
    SELECT * EXCLUDE (file_name), file_name AS _processed_time FROM {{cleaned_landing_hits}}
)
SELECT * FROM {{mart_of(loaded)}}
