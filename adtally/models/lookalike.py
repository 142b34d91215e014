"""Lookalike scoring: personalised PageRank on the device-app graph, seeded with recent installers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from adtally.features.responses import installs
from adtally.operators.joins import fits_broadcast, lookup_join, with_group_aggregates
from adtally.schedule import RunInstant
from adtally.sinks.scratch import materialize

_EDGES_PER_SLICE = 256


def score_lookalike_devices(
    usage: DataFrame,
    responses: DataFrame,
    run: RunInstant,
    num_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``is_installer`` and ``score`` for each device in ``usage``.

    Installers in the run's lookback week are the seeds and split an initial score of 1. Each
    iteration propagates scores from devices to apps and back, weighted by impressions, and
    teleports to the seeds with probability ``1 - damping``. Scores sum to 1, or to 0 without seeds.

    The only state between iterations is one value per app, which is broadcast if small enough.
    Edges are partitioned once by device, with high-degree devices salted into slices to limit skew.
    """
    if num_iterations < 1:
        raise ValueError("at least one step is needed")
    can_broadcast = fits_broadcast(usage.select("app_id").distinct())
    partition_cols = ["ifa", "slice"]
    edges = (
        _build_edges(usage, responses, run)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
    )
    edges.persist()

    def join_app_scores(app_scores: DataFrame) -> DataFrame:
        return lookup_join(
            edges, broadcast(app_scores) if can_broadcast else app_scores, ["app_id"]
        )

    def join_device_scores(device_scores: DataFrame) -> DataFrame:
        slice_id = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
        return edges.join(
            device_scores.select("ifa", slice_id, "score").hint("merge"), partition_cols
        )

    try:
        num_installers = edges.filter("is_installer").select("ifa").distinct().count()
        seed_score = col("is_installer").cast("double") / max(num_installers, 1)
        app_score = F.sum(col("score") * col("impressions") / col("device_impressions"))
        score_per_impression = (app_score / F.sum("impressions")).alias("offer")
        propagated_score = F.sum(col("impressions") * col("offer"))
        score = ((1 - damping) * seed_score + damping * propagated_score).alias("score")

        scored_edges = edges.withColumn("score", seed_score)
        for _ in range(num_iterations):
            app_scores = materialize(
                scored_edges.groupBy("app_id").agg(score_per_impression)
            )
            device_scores = (
                join_app_scores(app_scores)
                .groupBy("ifa", "slices", "is_installer")
                .agg(score)
            )
            scored_edges = join_device_scores(device_scores)
        return materialize(device_scores.drop("slices"))
    finally:
        edges.unpersist()


def _build_edges(usage: DataFrame, responses: DataFrame, run: RunInstant) -> DataFrame:
    installers = (
        installs(responses)
        .filter(run.covers("response_unixtime"))
        .select("ifa")
        .distinct()
    )
    device_aggs = {
        "device_impressions": F.sum("impressions"),
        "slices": ceil(count("*") / _EDGES_PER_SLICE),
    }
    edges = with_group_aggregates(usage, ["ifa"], device_aggs)
    flagged = lookup_join(
        edges, installers.withColumn("is_installer", lit(True)), ["ifa"], "left"
    )
    return flagged.fillna(False).withColumn(
        "slice", pmod(xxhash64("app_id"), col("slices"))
    )
