"""Tests that compare the shared operators with brute-force reference implementations."""
