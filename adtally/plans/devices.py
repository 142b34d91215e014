"""Plans for additional device-, profile- and cluster-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.features import exposure, identity
from adtally.features.frequency import with_prior_exposure
from adtally.plans.inputs import DEFAULT_RUN, read_history, read_week
from adtally.schedule import RunInstant
from adtally.sources.tables import read_table


def multi_window_device_counts(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Count impressions per device and exchange over several lookback windows, with recency."""
    return exposure.compute_lookback_counts(read_week(spark, data_dir, run), run)


def rolling_daily_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day exposure per device and day."""
    return exposure.compute_rolling_daily_counts(read_history(spark, data_dir))


def frequency_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with its device's counts for the preceding hour, day and week."""
    requests = read_history(spark, data_dir).select(
        "ifa", "request_id", "request_unixtime"
    )
    return with_prior_exposure(requests, recency=True)


def decayed_exposure(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute time-decayed exposure per device and ad unit, with a one-day half-life."""
    return exposure.compute_decayed_counts(read_week(spark, data_dir, run), run)


def device_sessions(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Sessionize each device's impressions for the week to measure ad load per session."""
    return exposure.sessionize(read_week(spark, data_dir, run))


def top_apps_per_device(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Return each device's top three apps by impression count for the week."""
    return exposure.get_top_apps(read_week(spark, data_dir, run))


def latest_device_per_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's latest device ID, breaking timestamp ties deterministically."""
    return identity.get_latest_devices(read_table(spark, data_dir, "profile_links"))


def profile_level_features(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute the week's counts per profile, assigning each device to its latest linked profile."""
    owners = identity.get_device_owners(
        read_table(spark, data_dir, "profile_links"), run
    )
    return identity.compute_owner_features(
        read_week(spark, data_dir, run), owners, "profile_id", run
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into connected components of the device-profile graph."""
    return identity.compute_device_clusters(
        read_table(spark, data_dir, "profile_links")
    )


def cluster_level_features(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute the week's counts per device cluster for cross-device frequency capping."""
    links = read_table(spark, data_dir, "profile_links")
    clusters = identity.compute_device_clusters(
        links.filter(col("seen_unixtime") <= run.unixtime)
    )
    return identity.compute_owner_features(
        read_week(spark, data_dir, run), clusters, "cluster_id", run
    )
