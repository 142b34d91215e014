"""Audience reach and frequency reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from adtally.features.eligibility import ALLOWED_EXCHANGES
from adtally.features.frequency import frequency_bucket, with_prior_exposure
from adtally.features.responses import with_clicked
from adtally.functions.columns import zero_if_null, sum_if
from adtally.operators.ranking import top_per_group
from adtally.schedule import WEEK

REACH_DIMENSIONS = ("exchange", "adunit", "day_start")


def reach_and_frequency(
    impressions: DataFrame, dimensions: Sequence[str] = REACH_DIMENSIONS
) -> DataFrame:
    """Compute impressions, exact reach and mean frequency for every subset of the dimensions.

    Rows are pre-aggregated by device and dimensions before the cube expands them.
    """
    return (
        impressions.groupBy("ifa", *dimensions)
        .count()
        .cube(*dimensions)
        .agg(
            F.sum("count").alias("impressions"), count_distinct("ifa").alias("devices")
        )
        .withColumn("frequency", col("impressions") / col("devices"))
    )


def exchange_overlap(
    impressions: DataFrame, exchanges: Sequence[str] = ALLOWED_EXCHANGES
) -> DataFrame:
    """Count the devices shared by each pair of exchanges.

    Each device's exchanges are aggregated into a bitmask, and all pairwise overlaps are computed
    from the histogram of the masks, which avoids a self-join on devices.
    """
    bits = {name: 1 << position for position, name in enumerate(sorted(set(exchanges)))}
    if not 2 <= len(bits) <= 63:
        raise ValueError("between 2 and 63 exchanges can be compared")
    exchange_bit = coalesce(
        *(when(col("exchange") == name, bit) for name, bit in bits.items())
    )
    histogram = (
        impressions.groupBy("ifa")
        .agg(bit_or(exchange_bit).alias("mask"))
        .groupBy("mask")
        .count()
    )

    def has_exchange(side: str) -> Column:
        return col("mask").bitwiseAND(col(f"bit_{side}")) != 0

    pairs = [struct(*map(lit, (*a, *b))) for a, b in combinations(bits.items(), 2)]
    exploded_pairs = inline(array(*pairs)).alias(
        "exchange_a", "bit_a", "exchange_b", "bit_b"
    )
    union_size = col("devices_a") + col("devices_b") - col("shared_devices")
    return (
        histogram.select("*", exploded_pairs)
        .groupBy("exchange_a", "exchange_b")
        .agg(
            sum_if(has_exchange("a"), "count").alias("devices_a"),
            sum_if(has_exchange("b"), "count").alias("devices_b"),
            sum_if(has_exchange("a") & has_exchange("b"), "count").alias(
                "shared_devices"
            ),
        )
        .filter((col("devices_a") > 0) & (col("devices_b") > 0))
        .withColumn("jaccard", col("shared_devices") / union_size)
    )


def spend_over_cap(impressions: DataFrame, cap: int = 10) -> DataFrame:
    """Report impressions and spend above the daily per-device ``cap``, by exchange and day.

    The excess is the total minus each device's first ``cap`` rows of the day. Both parts are
    reduced before the shuffle, so a skewed device's full day is never sorted in a single task.
    """
    df = impressions.select(
        "ifa",
        "day_start",
        "exchange",
        "request_unixtime",
        zero_if_null("price_micros").alias("price"),
    )
    order_by = [col("request_unixtime"), col("exchange"), col("price")]
    within_cap = top_per_group(df, ["ifa", "day_start"], order_by, cap).drop("rank")
    signed = df.withColumn("sign", lit(1)).unionByName(
        within_cap.withColumn("sign", lit(-1))
    )
    return (
        signed.groupBy("ifa", "exchange", "day_start")
        .agg(
            count_if(col("sign") > 0).alias("impressions"),
            F.sum("sign").alias("excess"),
            F.sum(col("sign") * col("price")).alias("excess_spend"),
        )
        .groupBy("exchange", "day_start")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("excess").alias("over_cap"),
            count_if(col("excess") > 0).alias("over_cap_devices"),
            F.sum("excess_spend").alias("over_cap_spend"),
        )
    )


def ad_fatigue(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute click rate per ad unit, bucketed by the device's impressions in the prior week."""
    df = with_clicked(with_prior_exposure(history, {"frequency": WEEK}), responses)
    return (
        df.groupBy("adunit", frequency_bucket(col("frequency")).alias("bucket"))
        .agg(count("*").alias("impressions"), count_if("is_clicked").alias("clicked"))
        .withColumn("click_rate", col("clicked") / col("impressions"))
    )
