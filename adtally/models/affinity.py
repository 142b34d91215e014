"""Recommend additional apps in which a device is likely to be reachable.

Devices and apps are co-clustered into a fixed number of clusters (the ``taste`` column). A device's
affinity vector (``leaning``) is derived from all its apps, and an app's from all its devices. Each
cluster ranks apps by usage among its devices, and a device's recommendations come from the ranking
of its highest-affinity cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    desc,
    explode,
    get,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    transform,
    try_divide,
    zip_with,
)

from adtally.functions.columns import zero_if_null, evaluate_once
from adtally.operators.joins import lookup_join
from adtally.operators.ranking import rank_by_count, top_per_group
from adtally.sinks.scratch import materialize

# Pseudo-count added to each cluster, spread by app popularity, so small ones are not overconfident.
SMOOTHING = 20

# Ranks expanded per row, so that a device with many apps is spread across tasks to limit skew.
_PAGE_SIZE = 1000


def compute_app_usage(weekly_impressions: DataFrame) -> DataFrame:
    """Count ``impressions`` per device and app, materialized for reuse in training and scoring."""
    app_impressions = weekly_impressions.filter(col("app_id").isNotNull())
    return materialize(
        app_impressions.groupBy("ifa", "app_id").agg(F.count("*").alias("impressions"))
    )


def train_affinity(
    usage: DataFrame, model_dir: str, num_clusters: int = 16, num_iterations: int = 3
) -> None:
    """Fit and save app affinities and per-cluster rankings, seeded with the most popular apps.

    Each iteration processes every device-app edge at O(``num_clusters``) cost per edge. No app
    pairs are generated.
    """
    top_apps = (
        usage.groupBy("app_id")
        .count()
        .orderBy(desc("count"), "app_id")
        .limit(num_clusters)
    )
    seeds = lit([row.app_id for row in top_apps.collect()]).cast("array<string>")
    one_hot = transform(seeds, lambda seed: (seed == col("app_id")).cast("double"))
    app_affinities = top_apps.select("app_id", one_hot.alias("leaning"))
    num_edges = usage.count()

    for _ in range(num_iterations):
        # Squaring emphasizes a device's dominant clusters, which improves cluster separation.
        membership = _l1_normalize(
            transform("leaning", lambda affinity: affinity * affinity)
        )
        devices = _compute_device_affinities(
            usage, app_affinities, num_clusters
        ).select("ifa", membership.alias("mix"))
        smoothed_counts = [
            F.sum(col("mix")[i] + lit(SMOOTHING) / num_edges)
            for i in range(num_clusters)
        ]
        per_app = lookup_join(usage, devices, ["ifa"]).groupBy("app_id")
        app_counts = materialize(per_app.agg(array(*smoothed_counts).alias("users")))
        totals = app_counts.agg(
            *(F.sum(col("users")[i]) for i in range(num_clusters))
        ).first()
        cluster_sizes = lit(list(totals)).cast("array<double>")
        shares = zip_with("users", cluster_sizes, lambda count, size: count / size)
        app_affinities = app_counts.select(
            "app_id", _l1_normalize(shares).alias("leaning")
        )

    app_affinities.write.parquet(f"{model_dir}/apps")
    exploded = app_counts.select("app_id", posexplode("users").alias("taste", "users"))
    rounded = exploded.withColumn("users", F.round("users", 2))
    ranked = rank_by_count(rounded, ["taste"], "users", "app_id")
    score = (col("users") / cluster_sizes[col("taste")]).alias("score")
    ranked.select("taste", "rank", "app_id", score).write.parquet(f"{model_dir}/lists")


def recommend_apps(usage: DataFrame, model_dir: str, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` highest-scoring apps that each device has not been seen in.

    For a device with n apps, these lie within the first n + ``top_k`` ranks of its cluster, so the
    result is exact even though only those ranks are fetched.
    """
    read_parquet = usage.sparkSession.read.parquet
    app_affinities = read_parquet(f"{model_dir}/apps")
    rankings = read_parquet(f"{model_dir}/lists")
    num_clusters = max((len(row.leaning) for row in app_affinities.take(1)), default=1)
    top_cluster = array_position("leaning", array_max("leaning")) - 1
    max_rank = col("apps") + top_k
    page_start = col("page")
    candidate_ranks = (
        _compute_device_affinities(usage, app_affinities, num_clusters)
        .select("ifa", "apps", top_cluster.alias("taste"))
        .withColumn("page", explode(sequence(lit(1), max_rank, lit(_PAGE_SIZE))))
        .repartition("ifa", "page")
        .withColumn(
            "rank",
            explode(sequence(page_start, least(page_start + _PAGE_SIZE - 1, max_rank))),
        )
    )
    candidates = lookup_join(candidate_ranks, rankings, ["taste", "rank"]).join(
        usage, ["ifa", "app_id"], "anti"
    )
    recommendations = top_per_group(
        candidates, ["ifa"], [col("rank")], top_k, "app_rank"
    )
    return recommendations.select("ifa", "app_rank", "app_id", "score")


def _compute_device_affinities(
    usage: DataFrame, app_affinities: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each device's app count and the usage-weighted sum of its apps' affinity vectors."""
    weight = log1p("impressions")
    weighted_sums = [
        zero_if_null(F.sum(weight * get("leaning", i))) for i in range(num_clusters)
    ]
    edges = lookup_join(usage, app_affinities, ["app_id"], "left")
    return edges.groupBy("ifa").agg(
        F.count("*").alias("apps"), array(*weighted_sums).alias("leaning")
    )


def _l1_normalize(vector: Column) -> Column:
    """Scale an array to sum to 1. An all-zero array is unchanged."""
    total = aggregate(vector, lit(0.0), lambda acc, x: acc + x)
    return evaluate_once(
        total,
        lambda norm: transform(vector, lambda x: zero_if_null(try_divide(x, norm))),
    )
