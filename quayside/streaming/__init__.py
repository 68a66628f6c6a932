"""Structured Streaming jobs over the declaration feed and incoming prices."""
