"""Parquet sinks that support retrying failed writes without data loss or duplicates."""
