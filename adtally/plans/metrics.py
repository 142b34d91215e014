"""Plans for config-driven metrics: columnar, nested JSON, or a mix of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, lit, map_from_arrays

from adtally.features.configured import (
    compute_configured_metrics,
    read_definitions,
    get_invalid_definitions,
)
from adtally.features.eligibility import filter_eligible
from adtally.operators.joins import merge_by_key
from adtally.operators.metrics import (
    COLUMNAR,
    NESTED,
    Metric,
    compute_metrics,
    parse_metrics,
)
from adtally.plans.inputs import DEFAULT_RUN, read_device_traffic, read_week
from adtally.schedule import RunInstant
from adtally.sinks.scratch import Workspace
from adtally.sources.tables import read_table

DEVICE_METRICS = {
    "spend": {
        "agg_type": COLUMNAR,
        "agg_func": "sum",
        "group_cols": ["ifa"],
        "metric_cols": ["price_micros"],
    },
    "last_seen": {
        "agg_type": COLUMNAR,
        "agg_func": "max",
        "group_cols": ["ifa"],
        "metric_cols": ["request_unixtime"],
    },
    "count_per_exchange_adunit": {
        "agg_type": NESTED,
        "agg_func": "count",
        "group_cols": ["ifa", "exchange", "adunit"],
        "metric_cols": ["request_unixtime"],
    },
    "last_activity_per_exchange": {
        "agg_type": NESTED,
        "agg_func": "latest",
        "group_cols": ["ifa", "exchange"],
        "metric_cols": ["activity", "request_unixtime"],
    },
}


def configured_metrics_by_device(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute the configured columnar and nested metrics, merged into one row per device."""
    return compute_metrics(
        read_week(spark, data_dir, run), parse_metrics(DEVICE_METRICS)
    )


def metrics_from_config_table(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute the config table's valid metrics per device, saving invalid definitions separately."""
    configs = read_table(spark, data_dir, "metric_configs")
    Workspace(spark, "metrics").save(get_invalid_definitions(configs), "refused")
    eligible = filter_eligible(read_table(spark, data_dir, "impressions"), run)
    return compute_configured_metrics(eligible, read_definitions(configs))


def columnar_device_metrics(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute the week's volume, price stats, first/last seen times and app count per device."""
    aggregates = {
        "impressions": ("count", "request_unixtime"),
        "priced": ("count", "price_micros"),
        "spend": ("sum", "price_micros"),
        "mean_price": ("avg", "price_micros"),
        "max_price": ("max", "price_micros"),
        "first_seen": ("min", "request_unixtime"),
        "last_seen": ("max", "request_unixtime"),
        "apps": ("count_distinct", "app_id"),
    }
    metrics = [
        Metric(name, COLUMNAR, agg_func, ["ifa"], [column])
        for name, (agg_func, column) in aggregates.items()
    ]
    return compute_metrics(read_week(spark, data_dir, run), metrics)


def merge_metrics_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-source metrics into one row per device, with nulls where a source has no match."""
    metrics_by_source = {
        "impressions": count("*").alias("impressions"),
        "ad_responses": F.max("response_unixtime").alias("last_response"),
        "profile_links": count_distinct("profile_id").alias("profiles"),
    }
    metric_dfs = [
        read_table(spark, data_dir, table).groupBy("ifa").agg(metric)
        for table, metric in metrics_by_source.items()
    ]
    return merge_by_key(metric_dfs, "ifa")


def nested_sum_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each device's spend per exchange and app over all traffic, as one JSON document."""
    spend_metric = Metric(
        "spend_per_exchange_app",
        NESTED,
        "sum",
        ["ifa", "exchange", "app_id"],
        ["price_micros"],
    )
    return compute_metrics(read_table(spark, data_dir, "impressions"), [spend_metric])


def nested_distinct_metric(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Count each device's distinct ad slots per exchange and day, as JSON."""
    slot_count_metric = Metric(
        "slots_per_exchange_day",
        NESTED,
        "count_distinct",
        group_cols=["ifa", "exchange", "day_start"],
        metric_cols=["app_id", "ad_placement"],
    )
    return compute_metrics(read_week(spark, data_dir, run), [slot_count_metric])


def nested_latest_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest app per exchange and placement, as JSON."""
    last_app_metric = Metric(
        "last_app",
        NESTED,
        "latest",
        group_cols=["ifa", "exchange", "ad_placement"],
        metric_cols=["app_id", "request_unixtime"],
    )
    return compute_metrics(read_device_traffic(spark, data_dir), [last_app_metric])


def nested_earliest_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's earliest device per link origin, as JSON."""
    first_device_metric = Metric(
        "first_device",
        NESTED,
        "earliest",
        ["profile_id", "origin"],
        ["ifa", "seen_unixtime"],
    )
    links = read_table(spark, data_dir, "profile_links")
    return compute_metrics(links, [first_device_metric], key="profile_id")


def nested_map_values(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Nest each device's pre-aggregated stats (count, first/last seen) by exchange and app."""
    group_cols = ["ifa", "exchange", "app_id"]
    stats = map_from_arrays(
        lit(["first", "impressions", "last"]),
        array(F.min("request_unixtime"), count("*"), F.max("request_unixtime")),
    )
    app_stats = (
        read_week(spark, data_dir, run).groupBy(*group_cols).agg(stats.alias("stats"))
    )
    return compute_metrics(
        app_stats, [Metric("app_stats", NESTED, None, group_cols, ["stats"])]
    )
