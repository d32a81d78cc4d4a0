"""Bronze layer: ingestion of delivered CSV files into the raw tables."""
