-- The maintained mart equals a rebuild from all rows.
SELECT * FROM {{mart_of(silver_hits)}}
