"""Default run timestamps and input readers shared by most plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.features.eligibility import get_exposures
from adtally.functions.devices import is_valid_device
from adtally.schedule import RunInstant
from adtally.sources.tables import read_table

DEFAULT_RUN = RunInstant.parse("2025-01-05T07:50:00")

# Timestamp for a full store load, which covers all received data rather than one run's window.
DEFAULT_LOAD = RunInstant.parse("2025-01-08T00:00:00")


def read_week(spark: SparkSession, data_dir: str, run: RunInstant) -> DataFrame:
    """Read the eligible impressions in the run's window, with their feature keys."""
    return get_exposures(read_table(spark, data_dir, "impressions"), run)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history of eligible impressions, with their feature keys."""
    return get_exposures(read_table(spark, data_dir, "impressions"))


def read_device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all impressions with a valid device ID, without transforming them."""
    return read_table(spark, data_dir, "impressions").filter(is_valid_device())
