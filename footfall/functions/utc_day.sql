CAST($input AT TIME ZONE 'UTC' AS DATE)
