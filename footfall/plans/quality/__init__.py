"""Data quality tests and reports for landing files, loads and warehouse layers."""
