-- Silver with only the newest row of each view.
SELECT * FROM {{newest_versions(silver_hits)}}
