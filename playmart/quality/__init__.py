"""Data quality checks and reports for validating a load."""
