"""Readers and writers: Parquet tables, message topics, transaction files, catalog tables."""
