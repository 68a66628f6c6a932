"""Batch jobs, one package per stage of the platform."""
