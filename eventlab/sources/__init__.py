"""Readers and writers: Parquet tables, comma-separated drop files, sinks."""
