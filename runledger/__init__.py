"""Runledger uses Spark to build an audit table of runs from the log directories of ETL systems."""

__version__ = "0.1.0"
