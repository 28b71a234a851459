"""Jobs that rewrite or repair stored tables. Each is idempotent and safe to interrupt."""
