"""Point-in-time frequency features based on a device's exposure before each impression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, length, lit, when

from adtally.functions.devices import pack_device_id
from adtally.operators.joins import lookup_join, union_all
from adtally.operators.lookback import Lookback
from adtally.schedule import DAY, HOUR, WEEK

PRIOR_WINDOWS = {"prior_1h": HOUR, "prior_1d": DAY, "prior_7d": WEEK}


def with_prior_exposure(
    history: DataFrame,
    windows: Mapping[str, int] = PRIOR_WINDOWS,
    *,
    recency: bool = False,
    weight: Column | int = 1,
) -> DataFrame:
    """Add a count of the device's prior impressions for each lookback window, given in seconds.

    Impressions in the same second are excluded from each other's counts. ``recency`` also adds
    ``seconds_since_previous``, which has no lookback limit and is null for a device's earliest
    timestamp. ``weight`` is the number of impressions each row represents.
    """
    # Pack the device ID: it dominates the aggregated row size and does not compress in a shuffle.
    keyed = history.withColumn("_device", pack_device_id())
    keys = ["_device", "request_unixtime"]
    lookback = Lookback(*keys, reach=max(windows.values()))
    counts = keyed.groupBy(*keys).agg(F.sum(lit(weight)).alias("shown"))
    features = {
        name: lookback.total("shown", span, 1) for name, span in windows.items()
    }
    is_active = col("shown") > 0
    if recency:
        # If the previous impression is outside the lookback, a marker row carries its time forward.
        counts = union_all(
            [counts, lookback.long_silences(counts.filter(is_active), "quiet_since")]
        )
        previous_time = greatest(
            lookback.latest("request_unixtime", newest=1),
            lookback.latest("quiet_since"),
        )
        features["seconds_since_previous"] = col("request_unixtime") - previous_time
    prior_exposure = (
        lookback.apply(counts, **features).filter(is_active).select(*keys, *features)
    )
    return lookup_join(keyed, prior_exposure, keys).drop("_device")


def frequency_bucket(frequency: Column) -> Column:
    """Round ``frequency`` down to a power of two, leaving 0 unchanged."""
    highest_bit = length(F.bin(frequency)) - 1
    power = call_function("shiftleft", lit(1).cast("long"), highest_bit)
    return when(frequency == 0, 0).otherwise(power)
