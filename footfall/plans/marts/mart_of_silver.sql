-- The daily marketing mart of all of silver.
SELECT * FROM {{mart_of(silver_hits)}}
