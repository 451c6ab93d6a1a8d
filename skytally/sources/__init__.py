"""Data sources and sinks: topics, Parquet tables and shared scratch storage."""
