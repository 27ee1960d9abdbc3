"""Data quality checks for models and raw tables."""
