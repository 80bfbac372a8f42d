"""Structured Streaming jobs. Input may arrive out of order, and late data is never dropped."""
