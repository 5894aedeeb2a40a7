"""Readers and writers: CSV exports, input tables, the message feed and partitioned Parquet tables."""
