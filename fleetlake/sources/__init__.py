"""Data sources and sinks: raw extracts, stored tables, CSV files and scratch storage."""
