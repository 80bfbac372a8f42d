"""Batch jobs. The DuckDB queries in ``sql`` define their expected results for the tests."""
