"""Structured Streaming jobs over the raw tables. Late-arriving rows are never dropped."""
