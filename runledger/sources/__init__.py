"""Data sources and sinks: log folders, settings and shared storage."""
