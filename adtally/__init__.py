"""Per-device ad exposure features on Apache Spark."""

__version__ = "0.1.0"
