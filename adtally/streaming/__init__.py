"""Structured Streaming jobs that update features incrementally as files arrive."""
