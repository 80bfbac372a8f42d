"""Test helpers: synthetic datasets and pure-Python reference implementations of the jobs."""
