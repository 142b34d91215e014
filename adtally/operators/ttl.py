"""Time-to-live (TTL) calculation for records in a key-value store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.operators.joins import with_group_aggregates
from adtally.schedule import MINUTE, WEEK

LOAD_INTERVAL_MINUTES = 15

# Time it takes for a load to reach the store.
LOAD_DELAY_MINUTES = 2

# Sentinel TTL that tells the store to leave a record's expiry unchanged. 0 and -1 are also
# reserved, so expired rows are dropped rather than written with a non-positive TTL.
KEEP_EXPIRY = -2


def full_ttl_seconds(interval_minutes: int = LOAD_INTERVAL_MINUTES) -> int:
    """Return the TTL in seconds from the last event: lookback window, load interval and delay."""
    return WEEK + (interval_minutes + LOAD_DELAY_MINUTES) * MINUTE


def remaining_ttl_seconds(
    last_seen: Column, now: Column | int, interval_minutes: int = LOAD_INTERVAL_MINUTES
) -> Column:
    """Return the TTL in seconds at ``now`` for a record whose last event was at ``last_seen``."""
    return last_seen.cast("long") - now + full_ttl_seconds(interval_minutes)


def assign_ttl(
    df: DataFrame,
    *,
    now: int,
    interval_start: int,
    keys: Sequence[str] = ("ifa",),
    time: str = "max_request_unixtime",
    running_by: Sequence[str] = (),
    interval_minutes: int = LOAD_INTERVAL_MINUTES,
    full_window: bool = False,
) -> DataFrame:
    """Add ``ttl`` to the rows of live records and drop all other rows.

    A record is a group of rows with the same ``keys``. Its last-seen time is the maximum ``time``
    or, with ``running_by``, the running maximum in that order, including the current row. It is
    live if that time is non-null, not after ``now``, and less than a full TTL old.

    Records last seen before ``interval_start`` were loaded by an earlier run and get
    ``KEEP_EXPIRY``. Set ``full_window`` to give every record its actual TTL, as a reload requires.
    """
    if interval_start >= now:
        raise ValueError(f"interval start {interval_start} is not before now ({now})")
    last_seen = col("_last_seen")
    is_live = (last_seen > now - full_ttl_seconds(interval_minutes)) & (
        last_seen <= now
    )
    ttl = remaining_ttl_seconds(last_seen, now, interval_minutes)
    if not full_window:
        ttl = when(last_seen < interval_start, KEEP_EXPIRY).otherwise(ttl)

    def apply_ttl(records: DataFrame) -> DataFrame:
        if running_by:
            running_window = Window.partitionBy(*keys).orderBy(*running_by)
            records = records.withColumn(
                "_last_seen", F.max(last_seen).over(running_window)
            )
        return records.filter(is_live).withColumn("ttl", ttl).drop("_last_seen")

    group_cols = list(dict.fromkeys([*keys, *running_by]))
    return with_group_aggregates(
        df.drop("ttl"), group_cols, {"_last_seen": F.max(time)}, apply_ttl
    )
