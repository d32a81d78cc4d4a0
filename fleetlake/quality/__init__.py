"""Data quality checks for the raw data and the star schema."""
