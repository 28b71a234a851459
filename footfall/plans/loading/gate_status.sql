CASE WHEN $input IS NULL THEN 'no_data' WHEN $input > 5 THEN 'fail' ELSE 'pass' END
