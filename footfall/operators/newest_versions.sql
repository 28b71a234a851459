-- The newest row of each view; on a tie the greatest row.
SELECT * FROM $input AS stored
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_time, url ORDER BY _processed_time DESC, stored DESC
) = 1
