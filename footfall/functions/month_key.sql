CAST(year($input) * 100 + month($input) AS INTEGER)
