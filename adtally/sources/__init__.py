"""Input table readers and parsers for their JSON columns."""
