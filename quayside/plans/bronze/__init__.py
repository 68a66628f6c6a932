"""Ingest raw sources into the lake without cleaning, and verify the copies."""
