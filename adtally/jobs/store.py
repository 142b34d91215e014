"""Keep a table of the key-value store's records in sync with published runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, octet_length, when

from adtally.features.eligibility import OptOuts
from adtally.functions.columns import zero_if_null
from adtally.functions.times import period_number
from adtally.operators.ttl import LOAD_INTERVAL_MINUTES, full_ttl_seconds
from adtally.schedule import HOUR, MINUTE, RunInstant
from adtally.sinks.versioned_table import VersionedTable
from adtally.sources.tables import SCHEMAS


class FeatureStore:
    """Table of store records, one per device. Each change creates a new table version."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = VersionedTable(spark, location, ["ifa"])

    def read(self) -> DataFrame:
        """Return the records in the latest committed version."""
        if self._table.latest_version() is None:
            return self._table.spark.createDataFrame([], SCHEMAS["store_records"])
        return self._table.read()

    def load(self, records: DataFrame) -> None:
        """Replace all records, for example with a dump of the key-value store."""
        latest_version = self._table.latest_version()
        self._table.replace(
            records, 0 if latest_version is None else latest_version + 1
        )

    def apply(self, documents: DataFrame, run: RunInstant) -> None:
        """Upsert a run's documents; see ``merge_documents``."""
        self.load(merge_documents(self.read(), documents, run))

    def erase(self, opt_outs: OptOuts) -> None:
        """Remove the records of opted-out devices. No-op if none match."""
        if not opt_outs.among(self.read()).isEmpty():
            self.load(opt_outs.remove_from(self.read()))


def is_live(run: RunInstant) -> Column:
    """Return whether a record is unexpired as of ``run``. A null expiry means it never expires."""
    return col("expires_unixtime").isNull() | (col("expires_unixtime") > run.unixtime)


def merge_documents(
    records: DataFrame, documents: DataFrame, run: RunInstant
) -> DataFrame:
    """Drop expired records and upsert the run's documents by device id.

    Records written after the run are newer than its documents and are not overwritten. Devices
    inactive during the last load interval keep their existing expiry. The merge is idempotent.
    """
    updates = documents.select("ifa", "ttl", col("imp_data").alias("document"))
    is_new = col("written_unixtime").isNull()
    should_upsert = col("ttl").isNotNull() & (
        is_new | (col("written_unixtime") <= run.unixtime)
    )
    seen_in_interval = col("ttl") >= full_ttl_seconds() - LOAD_INTERVAL_MINUTES * MINUTE

    def update_when(column: str, condition: Column, value: Column | int) -> Column:
        return when(condition, value).otherwise(col(column)).alias(column)

    should_refresh_expiry = should_upsert & (is_new | seen_in_interval)
    return (
        records.filter(is_live(run))
        .join(updates, "ifa", "full")
        .select(
            "ifa",
            update_when("written_unixtime", should_upsert, run.unixtime),
            update_when(
                "expires_unixtime", should_refresh_expiry, col("ttl") + run.unixtime
            ),
            update_when("imp_data", should_upsert, col("document")),
        )
    )


def forecast_expiry(records: DataFrame, run: RunInstant) -> DataFrame:
    """Forecast expiring and remaining records and bytes per hour, assuming no further runs."""
    hours_ahead = period_number(col("expires_unixtime") - run.unixtime - 1, HOUR) + 1
    hourly = (
        records.filter(is_live(run))
        .groupBy(hours_ahead.alias("hours_ahead"))
        .agg(
            count("*").alias("expiring_records"),
            zero_if_null(F.sum(octet_length("imp_data"))).alias("expiring_bytes"),
        )
    )
    # An unpartitioned window is safe here: one row per hour, plus one for non-expiring records.
    later_hours_window = Window.orderBy(desc_nulls_first("hours_ahead")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = {
        f"remaining_{unit}": zero_if_null(
            F.sum(f"expiring_{unit}").over(later_hours_window)
        )
        for unit in ("records", "bytes")
    }
    return hourly.withColumns(remaining).dropna(subset="hours_ahead")
