"""Readers and writers: Parquet tables, CSV feeds, JDBC with file fallback, model artifacts."""
