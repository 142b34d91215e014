"""Approximate reports built on mergeable sketches whose size is independent of device count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from adtally.operators.similarity import find_similar_sets
from adtally.schedule import DAY

# 2**13 registers: at most 8 KiB per sketch, with a relative standard error of about 1.2%.
REACH_PRECISION = 13

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 256


def daily_reach_sketches(history: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog sketch of the distinct devices for each app and day."""
    return (
        history.filter(col("app_id").isNotNull())
        .groupBy("app_id", "day_start")
        .agg(hll_sketch_agg("ifa", REACH_PRECISION).alias("sketch"))
    )


def rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and rolling ``days``-day reach from sketches, per app and active day.

    An app and day may have several sketches, so late-arriving data can be appended as a new one.
    """
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("app_id", (col("day_start") + col("age") * DAY).alias("day_start"))
        .agg(
            hll_sketch_estimate(hll_union_agg(when(is_same_day, col("sketch")))).alias(
                "reach_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"reach_{days}d"),
        )
        .filter(col("reach_1d") > 0)
    )


def frequency_percentiles(
    week: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of impressions per device for each exchange and ad unit."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_values = percentile_approx("count", fractions, QUANTILE_ACCURACY)
    return (
        week.groupBy("exchange", "adunit", "ifa")
        .count()
        .groupBy("exchange", "adunit")
        .agg(
            count("*").alias("devices"),
            map_from_arrays(lit(list(percentiles)), percentile_values).alias("values"),
        )
        .select("*", explode("values").alias("percentile", "frequency"))
        .select("exchange", "adunit", "percentile", "devices", "frequency")
    )


def heavy_keys(
    week: DataFrame,
    dimensions: Sequence[str] = ("ifa", "app_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find each dimension's heavy hitters (values in at least ``min_share`` of rows) in one pass.

    Only frequent-items sketches are shuffled, not raw values. The error is below ``min_share / 4``,
    so every heavy hitter is reported and no value with a share below ``min_share / 2`` is.
    """
    # A sketch that tracks n items has an error below 3.5 / n of the row count.
    capacity = math.ceil(3.5 / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    values = create_map(
        *(part for name in dimensions for part in (lit(name), col(name)))
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {capacity}), {top_k})"
    )
    return (
        week.select(explode(values).alias("dimension", "value"))
        .groupBy("dimension", spark_partition_id() % _MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {capacity})").alias("summary"),
            count("*").alias("rows"),
        )
        .groupBy("dimension")
        .agg(
            expr(top_k_expr).alias("leaders"), F.sum("rows").alias("total_impressions")
        )
        .select(
            "dimension",
            inline("leaders").alias("value", "estimated_impressions"),
            "total_impressions",
        )
        .filter(col("value").isNotNull())
        .filter(
            col("estimated_impressions") >= 0.75 * min_share * col("total_impressions")
        )
    )


def similar_apps(
    week: DataFrame, threshold: float = 0.15, min_devices: int = 3
) -> DataFrame:
    """Find app pairs whose audiences have a Jaccard similarity of about ``threshold`` or more."""
    audiences = week.filter(col("app_id").isNotNull())
    pairs = find_similar_sets(
        audiences, "app_id", "ifa", threshold, min_size=min_devices
    )
    return pairs.withColumnsRenamed({"a": "app_a", "b": "app_b"})
