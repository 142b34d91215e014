"""Aggregate reports on data quality, audiences and ad performance."""
