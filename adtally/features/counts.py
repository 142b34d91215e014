"""Flat seven-day impression counts used to build the feature documents."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    lit,
    size,
    struct,
    when,
)

from adtally.features.eligibility import ALLOWED_EXCHANGES, AllowList, get_exposures
from adtally.functions.columns import as_column
from adtally.operators.joins import lookup_join
from adtally.operators.ttl import remaining_ttl_seconds
from adtally.schedule import WEEK, RunInstant

COUNT_KEYS = ("ifa", "exchange", "adunit", "activity", "app_id", "day_start")

# Devices with more impressions than this are hot keys and are salted across tasks.
HOT_DEVICE_IMPRESSIONS = 5000

# Clustering counts by document branch improves compression in files and downstream shuffles.
_BRANCH_KEYS = ("exchange", "adunit", "ifa")
_STORAGE_ORDER = (*_BRANCH_KEYS, "app_id", "activity", "day_start")


def count_impressions(df: DataFrame, keys: Sequence[str] = COUNT_KEYS) -> DataFrame:
    """Aggregate ``impressions`` and ``max_request_unixtime`` per key. Supports streaming input."""
    return df.groupBy(*keys).agg(
        count("*").alias("impressions"),
        F.max("request_unixtime").alias("max_request_unixtime"),
    )


def with_device_ttl(
    counts: DataFrame,
    as_of: Column | int | Sequence[RunInstant],
    keys: Sequence[str] = ("ifa",),
) -> DataFrame:
    """Add each device's remaining TTL. All counts must be in the window ending at ``as_of``.

    If ``as_of`` is a sequence of runs, ``ttl`` is an array with one TTL per run, computed from the
    counts in that run's window. Each count must then be entirely inside or outside each window.

    A regular device's counts are colocated in one task and emitted contiguously, which improves
    compression in files and downstream shuffles. A hot device's counts are salted across tasks
    and its TTL is broadcast, with at most one row per ``HOT_DEVICE_IMPRESSIONS`` impressions.
    """
    key_cols = [as_column(key) for key in keys]
    latest = col("max_request_unixtime")

    def compute_ttl(max_fn: Callable[[Column], Column]) -> Column:
        def compute_run_ttl(run: RunInstant) -> Column:
            in_window = latest.between(run.window_start, run.unixtime)
            return remaining_ttl_seconds(max_fn(when(in_window, latest)), run.unixtime)

        if isinstance(as_of, Sequence):
            return array(*map(compute_run_ttl, as_of))
        return remaining_ttl_seconds(max_fn(latest), as_of)

    # Both consumers of the counts read every column, so Spark reuses the scan and shuffle.
    hot_devices = (
        counts.groupBy(*key_cols)
        .agg(
            F.sum("impressions").alias("_total"), compute_ttl(F.max).alias("_busy_ttl")
        )
        .filter(col("_total") > HOT_DEVICE_IMPRESSIONS)
    )
    salt = when(col("_total").isNotNull(), F.hash(*map(as_column, counts.columns)))
    window = Window.partitionBy(*key_cols, salt)
    return (
        lookup_join(counts, broadcast(hot_devices), keys, "left")
        .withColumn(
            "ttl", coalesce("_busy_ttl", compute_ttl(lambda ts: F.max(ts).over(window)))
        )
        .drop("_total", "_busy_ttl")
    )


def window_counts(
    impressions: DataFrame,
    runs: Sequence[RunInstant],
    exchanges: AllowList = ALLOWED_EXCHANGES,
) -> DataFrame:
    """Compute counts and ``ttl`` for one or more runs in one scan, tagged with ``run_unixtime``.

    Window boundaries split time into panes whose rows all belong to the same runs. Rows are
    aggregated once per pane, and the counts are replicated per run only after the final shuffle.
    """
    in_any_window = reduce(operator.or_, (run.covers() for run in runs))
    df = get_exposures(impressions.filter(in_any_window), exchanges=exchanges)
    if len(runs) == 1:
        run_time = lit(runs[0].unixtime).cast("long")
        return with_device_ttl(
            count_impressions(df).withColumn("run_unixtime", run_time), run_time
        )
    starts = sorted(
        {start for run in runs for start in (run.window_start, run.unixtime + 1)}
    )
    panes = count_impressions(
        df.withColumn("pane", _pane_start(starts)), (*COUNT_KEYS, "pane")
    )
    return _aggregate_panes(with_device_ttl(panes.drop("pane"), runs), runs)


def _aggregate_panes(panes: DataFrame, runs: Sequence[RunInstant]) -> DataFrame:
    """Collect each key's panes into one row, then sum the panes within each run's window."""
    run_time = col("run_unixtime")
    latest = "max_request_unixtime"
    run_times = array(*(lit(run.unixtime).cast("long") for run in runs)).alias(
        "run_unixtime"
    )
    grouped = panes.repartition(*_BRANCH_KEYS).groupBy(*_STORAGE_ORDER)
    panes_by_key = grouped.agg(
        collect_list(struct("impressions", latest)).alias("panes"),
        first("ttl").alias("ttl"),
    )
    window_panes = F.filter(
        "panes", lambda pane: pane[latest].between(run_time - WEEK, run_time)
    )
    total = aggregate("seen.impressions", lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        panes_by_key.sortWithinPartitions(*_STORAGE_ORDER)
        .withColumn("run", explode(arrays_zip(run_times, "ttl")))
        .select(*COUNT_KEYS, "panes", "run.*")
        .withColumn("seen", window_panes)
        .filter(size("seen") > 0)
        .withColumns({"impressions": total, latest: array_max(f"seen.{latest}")})
        .select(*COUNT_KEYS, run_time, "impressions", latest, "ttl")
    )


def _pane_start(starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the last one at or before the request time."""
    middle = len(starts) // 2
    if not middle:
        return lit(starts[0])
    is_earlier = col("request_unixtime") < starts[middle]
    return when(is_earlier, _pane_start(starts[:middle])).otherwise(
        _pane_start(starts[middle:])
    )


def find_changed_devices(
    history: DataFrame, old_run: RunInstant, new_run: RunInstant
) -> DataFrame:
    """Return the devices whose counts differ between two runs, with the change type.

    Only rows in exactly one of the two windows can change a count. Rows in the overlap are
    pre-aggregated to one total per device before the shuffle.
    """
    in_old = old_run.covers()
    in_new = new_run.covers()
    delta_keys = [when(in_old != in_new, col(key)).alias(key) for key in COUNT_KEYS[1:]]
    devices = (
        history.filter(in_old | in_new)
        .groupBy("ifa", *delta_keys)
        .agg(count_if(in_old).alias("before"), count_if(in_new).alias("after"))
        .groupBy("ifa")
        .agg(
            F.sum("before").alias("impressions_before"),
            F.sum("after").alias("impressions_after"),
            count_if(col("before") != col("after")).alias("changed_groups"),
        )
    )
    change = (
        when(col("impressions_before") == 0, "insert")
        .when(col("impressions_after") == 0, "delete")
        .otherwise("update")
    )
    return devices.filter(col("changed_groups") > 0).select(
        "ifa",
        change.alias("change"),
        "impressions_before",
        "impressions_after",
        "changed_groups",
    )
