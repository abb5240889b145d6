"""Readers and writers: Parquet tables, documents, JDBC, topics, CSV exports, object files."""
