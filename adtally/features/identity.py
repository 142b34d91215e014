"""Identity resolution: map devices to profiles and clusters of linked profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number

from adtally.features.counts import count_impressions
from adtally.functions.devices import is_valid_device
from adtally.operators.components import connected_components
from adtally.operators.joins import lookup_join, with_group_aggregates
from adtally.operators.nesting import nest_json
from adtally.operators.ranking import first_or_last_per_group
from adtally.operators.ttl import remaining_ttl_seconds
from adtally.schedule import RunInstant
from adtally.sinks.scratch import materialize


def get_latest_devices(links: DataFrame) -> DataFrame:
    """Return the latest device for each profile, preferring a non-null ID on ties."""
    latest = first_or_last_per_group(links, ["profile_id"], "ifa", by=["seen_unixtime"])
    return latest.select("profile_id", "ifa", "seen_unixtime")


def get_device_owners(links: DataFrame, run: RunInstant) -> DataFrame:
    """Return the latest profile linked to each device as of the run."""
    valid = links.filter(
        col("profile_id").isNotNull() & (col("seen_unixtime") <= run.unixtime)
    )
    owners = first_or_last_per_group(valid, ["ifa"], "profile_id", by=["seen_unixtime"])
    return owners.select("ifa", "profile_id")


def compute_owner_features(
    week: DataFrame, owners: DataFrame, owner_col: str, run: RunInstant
) -> DataFrame:
    """Aggregate exposure by ``owner_col``. ``owners`` must have one row per device."""
    levels = ["exchange", "day_start"]
    # Rows are unique per device, exchange and day. Flag each device's first row to count it once.
    is_first = row_number().over(Window.partitionBy("ifa").orderBy(*levels)) == 1
    counts = (
        count_impressions(week, ["ifa", *levels])
        .withColumn("is_first", is_first)
        .join(owners.select("ifa", owner_col), "ifa")
        .groupBy(owner_col, *levels)
        .agg(
            count_if("is_first").alias("devices"),
            F.sum("impressions").alias("impressions"),
            F.sum("impressions").alias("count_per_exchange_day"),
            F.max("max_request_unixtime").alias("last_seen"),
        )
    )
    aggs = {"devices": F.sum, "impressions": F.sum, "last_seen": F.max}
    nested = nest_json(
        counts, [owner_col], levels, ["count_per_exchange_day"], aggs, small=True
    )
    return nested.select(
        owner_col,
        "devices",
        "impressions",
        "count_per_exchange_day",
        remaining_ttl_seconds(col("last_seen"), run.unixtime).alias("ttl"),
    )


def compute_device_clusters(links: DataFrame) -> DataFrame:
    """Cluster devices that are transitively connected through shared profiles.

    ``cluster_id`` is the minimum profile ID in the cluster.
    """
    pairs = (
        links.filter(col("profile_id").isNotNull() & is_valid_device())
        .select("ifa", "profile_id")
        .distinct()
    )
    # Connect each device's profiles to its minimum profile ID. This yields a profile-only graph
    # with at most one edge per link and none for the many devices with a single profile.
    edges = materialize(
        with_group_aggregates(pairs, ["ifa"], {"anchor": F.min("profile_id")})
    )
    components = connected_components(
        edges.select("anchor", "profile_id").toDF("a", "b")
    )
    clusters = with_group_aggregates(
        materialize(components),
        ["component"],
        {"cluster_id": F.min("node"), "cluster_profiles": count("*")},
    )
    devices = edges.filter(col("anchor") == col("profile_id")).select(
        "ifa", col("anchor").alias("node")
    )
    members = lookup_join(devices, clusters, ["node"], "left").select(
        "ifa",
        coalesce("cluster_id", "node").alias("cluster_id"),
        coalesce("cluster_profiles", lit(1)).alias("cluster_profiles"),
    )
    with_sizes = with_group_aggregates(
        members, ["cluster_id"], {"cluster_devices": count("*")}
    )
    return with_sizes.select("ifa", "cluster_id", "cluster_devices", "cluster_profiles")
