"""Gap-based sessionization: group consecutive events into sessions or lifetimes.

Events in the same ``gap``-second time slot always belong to the same session. Pre-aggregating by
slot combines map-side and keeps the row count per key small, however many events the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from adtally.functions.times import period_number


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Compute ``first_seen``, ``last_seen`` and ``events`` per key and ``slot``.

    Also supports streaming DataFrames.
    """
    return events.groupBy(*keys, period_number(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        count("*").alias("events"),
    )


def assign_session_numbers(
    slots: DataFrame,
    key: str,
    gap: int,
    start_col: str = "first_seen",
    end_col: str = "last_seen",
) -> DataFrame:
    """Add ``spell``, a 1-based session number per key. Rows must be unique per key and slot."""
    slot_window = Window.partitionBy(key).orderBy("slot")
    is_same_session = col(start_col) - lag(end_col).over(slot_window) <= gap
    return (
        slots.withColumn("_starts", when(is_same_session, 0).otherwise(1))
        .withColumn("spell", F.sum("_starts").over(slot_window))
        .drop("_starts")
    )


def merge_slots_into_sessions(slots: DataFrame, key: str, gap: int) -> DataFrame:
    """Compute ``first_seen``, ``last_seen`` and ``events`` per key and session (``spell``)."""
    return (
        assign_session_numbers(slots, key, gap)
        .groupBy(key, "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("events").alias("events"),
        )
    )
