"""Audience segmentation: cluster devices by their distribution of impressions over ad units.

Ad units are free text, so their cardinality is unbounded. Distributions and segment centroids are
therefore stored in long format, with one row per device (or segment) and ad unit.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
)

from adtally.functions.columns import zero_if_null, sum_if
from adtally.operators.joins import lookup_join, with_group_aggregates
from adtally.operators.ranking import rank_by_count
from adtally.sinks.scratch import materialize

# Number of buckets in the count sketches used for the initial clustering.
_SKETCH_WIDTH = 64

_SCHEMA = "ifa string, impressions bigint, segment int, distance double"


def segment_devices(
    impressions: DataFrame,
    centroids_path: str,
    num_segments: int = 6,
    seed: int = 1,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each device a ``segment`` by k-means, along with its ``distance`` to the centroid.

    Segments are initialised by k-means on count sketches. Lloyd iterations on the exact
    distributions then run until the fraction of devices closer to another centroid than to their
    own is at most ``tolerance``. Centroids are written to ``centroids_path`` with the columns
    ``segment``, ``adunit`` and ``share``.
    """
    counts = impressions.groupBy("ifa", "adunit").count()
    distributions = materialize(
        with_group_aggregates(counts, ["ifa"], {"impressions": F.sum("count")})
    )
    if distributions.isEmpty():
        return impressions.sparkSession.createDataFrame([], _SCHEMA)

    assignments = materialize(
        _run_kmeans(_build_count_sketches(distributions), num_segments, seed)
    )
    assigned_sq_dist = col("squares")[col("segment")]
    min_sq_dist = array_min("squares")
    while True:
        centroids, distances = _compute_centroids_and_distances(
            distributions, assignments, num_segments
        )
        if (
            distances.agg(avg((assigned_sq_dist > min_sq_dist).cast("int"))).first()[0]
            <= tolerance
        ):
            break
        nearest_segment = (array_position("squares", min_sq_dist) - 1).cast("int")
        assignments = distances.select("ifa", nearest_segment.alias("segment"))

    shares = centroids.select(posexplode("centre").alias("segment", "share"), "adunit")
    shares.dropna(subset="share").select("segment", "adunit", "share").write.parquet(
        centroids_path
    )
    return distances.select(
        "ifa", "impressions", "segment", sqrt(assigned_sq_dist).alias("distance")
    )


def _build_count_sketches(distributions: DataFrame) -> DataFrame:
    """Build a count sketch per device, with no collisions among the most common ad units."""
    adunit_ranks = rank_by_count(
        distributions.groupBy("adunit").count(), [], "count", "adunit"
    ).drop("count")
    sign = F.hash("adunit").bitwiseAND(1) * 2 - 1
    buckets = sequence(lit(0), lit(_SKETCH_WIDTH - 1))
    sketch = transform(
        buckets, lambda i: zero_if_null(col("sums")[i]) / col("impressions")
    )
    return (
        lookup_join(distributions, adunit_ranks, ["adunit"])
        .groupBy(
            "ifa", "impressions", (col("rank") % _SKETCH_WIDTH).cast("int").alias("at")
        )
        .agg(F.sum(sign * col("count")).alias("sum"))
        .groupBy("ifa", "impressions")
        .agg(map_from_entries(collect_list(struct("at", "sum"))).alias("sums"))
        .select("ifa", sketch.alias("sketch"))
        .transform(materialize)
    )


def _run_kmeans(sketches: DataFrame, num_segments: int, seed: int) -> DataFrame:
    # Low-volume devices often have identical sketches, so weighted distinct rows are much cheaper to fit.
    features = array_to_vector("sketch").alias("features")
    weighted_sketches = materialize(sketches.groupBy("sketch").count()).select(
        features, "count"
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        seed=seed,
        maxIter=50,
        tol=1e-3,
    )
    # The block solver fails when there are fewer distinct sketches than segments.
    model = kmeans.setSolver("row").fit(weighted_sketches)
    return model.transform(sketches.select("ifa", features)).drop("features")


def _compute_centroids_and_distances(
    distributions: DataFrame, assignments: DataFrame, num_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return centroids per ad unit (``centre``) and squared distances per device (``squares``).

    Both columns are arrays indexed by segment, with null for empty segments.
    """
    sizes = dict(assignments.groupBy("segment").count().collect())
    members = lookup_join(distributions, assignments, ["ifa"])
    share = col("count") / col("impressions")
    means = [
        sum_if(col("segment") == s, share) / lit(sizes.get(s))
        for s in range(num_segments)
    ]
    centroids = materialize(
        members.groupBy("adunit").agg(array(*means).alias("centre"))
    )

    # |x - c|^2 = sum(x * (x - 2c)) + |c|^2, so ad units with no impressions contribute only via |c|^2.
    centroid_shares = [col("centre")[s] for s in range(num_segments)]
    sq_norms = centroids.agg(*(F.sum(mean * mean) for mean in centroid_shares)).first()
    sq_dists = [
        F.abs(F.round(F.sum(share * (share - 2 * mean)) + lit(sq_norm), 13))
        for mean, sq_norm in zip(centroid_shares, sq_norms)
    ]
    by_device = lookup_join(members, centroids, ["adunit"]).groupBy(
        "ifa", "impressions", "segment"
    )
    return centroids, materialize(by_device.agg(array(*sq_dists).alias("squares")))
