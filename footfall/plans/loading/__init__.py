"""Landing file ingestion into the warehouse, with run auditing and data quality checks."""
