regexp_extract($input, '^[^?#]*')
