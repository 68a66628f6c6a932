"""End-to-end job tests: results, persisted output, failure handling and recovery."""
