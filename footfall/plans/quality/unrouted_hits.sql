-- The bronze rows that are neither accepted nor rejected.
SELECT * EXCLUDE (broken, rejected, accepted)
FROM {{judged_hits(bronze_hits)}}
WHERE NOT rejected AND NOT accepted
