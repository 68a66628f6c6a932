"""Standardize Bronze into Silver, by full rebuild or incremental merge."""
