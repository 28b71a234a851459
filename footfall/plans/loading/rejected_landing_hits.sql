-- The landing rows that reach quarantine.
SELECT * EXCLUDE (file_name, broken, rejected, accepted) FROM {{judged_landing_hits}} WHERE rejected
