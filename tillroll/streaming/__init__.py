"""Structured Streaming jobs that incrementally update Parquet tables from the order feed or a CSV directory."""
