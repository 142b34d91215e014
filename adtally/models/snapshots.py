"""Point-in-time snapshots of device features, with labels from the following prediction horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    explode,
    lit,
    when,
)

from adtally.functions.columns import sum_if
from adtally.functions.times import period_number
from adtally.schedule import DAY, WEEK, RunInstant


def training_instants(run: RunInstant, horizon: int, count: int) -> list[RunInstant]:
    """Return the latest ``count`` instants whose horizons do not overlap and have ended by ``run``."""
    return [run.shifted(-horizon * step) for step in range(1, count + 1)]


def explode_by_snapshot(
    df: DataFrame, time_col: str, instants: Sequence[RunInstant], horizon: int
) -> DataFrame:
    """Emit each row once per snapshot (``as_of``) whose lookback week or ``horizon`` contains it.

    ``age`` is in seconds and is negative within the horizon. To avoid leakage, features must use
    only rows with ``age >= 0``; the others are for labels.
    """
    in_range = col(time_col).between(
        min(instants).window_start, max(instants).unixtime + horizon
    )
    return (
        df.filter(in_range)
        .withColumn("as_of", explode(lit([instant.unixtime for instant in instants])))
        .withColumn("age", col("as_of") - col(time_col))
        .filter(col("age").between(-horizon, WEEK))
    )


def build_device_snapshots(
    history: DataFrame, instants: Sequence[RunInstant], horizon: int = 0
) -> DataFrame:
    """Build one row per snapshot instant and device active in its lookback week, in a single scan.

    ``upcoming`` counts the device's impressions in the ``horizon`` seconds after the instant.
    """
    age = col("age")
    in_lookback = age >= 0
    day_bit = call_function("shiftleft", lit(1), period_number(age, DAY).cast("int"))
    return (
        explode_by_snapshot(history, "request_unixtime", instants, horizon)
        .groupBy("as_of", "ifa")
        .agg(
            count_if(in_lookback).alias("impressions_7d"),
            count_if(age.between(0, 3 * DAY)).alias("impressions_3d"),
            count_if(age.between(0, DAY)).alias("impressions_1d"),
            bit_count(bit_or(when(in_lookback, day_bit))).alias("active_days"),
            (F.min(when(in_lookback, age)) / DAY).alias("quiet_days"),
            sum_if(in_lookback & (col("price_micros") > 0), "price_micros").alias(
                "spend"
            ),
            count_if(~in_lookback).alias("upcoming"),
        )
        .filter(col("impressions_7d") > 0)
    )
