"""Readers and writers: Parquet, CSV, SQLite, HTML pages and catalog tables."""
