-- The landing rows that reach silver.
SELECT * EXCLUDE (file_name) FROM {{cleaned_landing_hits}}
