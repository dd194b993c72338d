"""Data quality checks for the extracts of all four domains."""
