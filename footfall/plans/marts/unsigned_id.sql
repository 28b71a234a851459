CAST((CAST($input AS HUGEINT) + 18446744073709551616) % 18446744073709551616 AS DECIMAL(20, 0))
