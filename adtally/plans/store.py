"""Plans for the key-value store: record TTLs, stored documents and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adtally.features.counts import count_impressions
from adtally.features.documents import (
    build_capped_documents,
    build_device_documents,
    document_bytes,
)
from adtally.functions.json_text import unescape_nested_json
from adtally.jobs.store import FeatureStore, forecast_expiry
from adtally.operators.ttl import assign_ttl
from adtally.plans.inputs import (
    DEFAULT_LOAD,
    DEFAULT_RUN,
    read_device_traffic,
    read_week,
)
from adtally.schedule import DAY, MINUTE, RunInstant
from adtally.sinks.scratch import Workspace, materialize
from adtally.sources.stored_documents import decode_documents, flatten_counts
from adtally.sources.tables import on_all_cores, read_table


def ttl_keep_existing(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_LOAD
) -> DataFrame:
    """Assign TTLs for a daily load, keeping the existing expiry of devices not seen that day."""
    counts = count_impressions(
        read_device_traffic(spark, data_dir), ["ifa", "exchange"]
    )
    return assign_ttl(counts, now=run.unixtime, interval_start=run.unixtime - DAY)


def ttl_full_window(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_LOAD
) -> DataFrame:
    """Assign every unexpired device its actual remaining TTL, for a full reload of the store."""
    counts = count_impressions(read_device_traffic(spark, data_dir), ["ifa", "app_id"])
    return assign_ttl(
        counts, now=run.unixtime, interval_start=run.unixtime - DAY, full_window=True
    )


def ttl_running(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_LOAD
) -> DataFrame:
    """Assign TTLs from the latest impression known as of each arrival date."""
    keys = ["ifa", "exchange", "partition_date"]
    counts = count_impressions(read_device_traffic(spark, data_dir), keys)
    return assign_ttl(
        counts,
        now=run.unixtime,
        interval_start=run.unixtime - DAY,
        running_by=["partition_date"],
    )


def ttl_by_device_and_exchange(
    spark: SparkSession,
    data_dir: str,
    run: RunInstant = DEFAULT_LOAD,
    interval_minutes: int = 480,
) -> DataFrame:
    """Assign TTLs to records keyed by device and exchange, loaded every eight hours by default."""
    return assign_ttl(
        count_impressions(
            read_device_traffic(spark, data_dir), ["ifa", "exchange", "app_id"]
        ),
        now=run.unixtime,
        interval_start=run.unixtime - interval_minutes * MINUTE,
        keys=["ifa", "exchange"],
        interval_minutes=interval_minutes,
    )


def document_sizes(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute each device's document size in bytes to detect oversized documents before a run."""
    return document_bytes(count_impressions(read_week(spark, data_dir, run)), run)


def size_capped_documents(
    spark: SparkSession,
    data_dir: str,
    run: RunInstant = DEFAULT_RUN,
    max_leaves: int = 50,
) -> DataFrame:
    """Build documents truncated to each device's most recent counts to fit a record size limit."""
    return build_capped_documents(
        count_impressions(read_week(spark, data_dir, run)), run, max_leaves
    )


def unescape_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape the JSON strings embedded in stored documents into plain nested JSON."""
    unescaped = unescape_nested_json("imp_data")
    return read_table(spark, data_dir, "store_records").select(
        "ifa",
        unescaped.alias("imp_data"),
        (~unescaped.eqNullSafe(col("imp_data"))).alias("changed"),
    )


def store_documents_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored documents into flat counts and quarantine the invalid ones."""
    decoded = decode_documents(
        on_all_cores(read_table(spark, data_dir, "store_records"))
    )
    is_invalid = col("leaves").isNull()
    decoded = materialize(
        decoded.withColumn("imp_data", when(is_invalid, col("imp_data")))
    )
    Workspace(spark, "store").save(
        decoded.filter(is_invalid).select("ifa", "imp_data"), "quarantine"
    )
    return flatten_counts(decoded)


def store_upsert(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Upsert a run's documents into the store and return all store records."""
    store = FeatureStore(spark, Workspace(spark, "store").path("records"))
    store.load(read_table(spark, data_dir, "store_records"))
    store.apply(
        build_device_documents(count_impressions(read_week(spark, data_dir, run)), run),
        run,
    )
    return store.read()


def store_expiry_forecast(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Forecast the records and bytes that expire each hour if no later run refreshes them."""
    return forecast_expiry(read_table(spark, data_dir, "store_records"), run)
