"""Per-device ad exposure aggregated by recency, day, session and app."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    lit,
    posexplode,
    try_divide,
    when,
)

from adtally.functions.columns import sum_if
from adtally.operators.joins import with_group_aggregates
from adtally.operators.ranking import top_with_totals
from adtally.operators.spells import assign_session_numbers, aggregate_time_slots
from adtally.schedule import DAY, HOUR, MINUTE, WEEK, RunInstant

LOOKBACKS = {"15m": 15 * MINUTE, "1h": HOUR, "1d": DAY, "7d": WEEK}
SESSION_GAP = 30 * MINUTE


def compute_lookback_counts(
    week: DataFrame, run: RunInstant, lookbacks: Mapping[str, int] = LOOKBACKS
) -> DataFrame:
    """Compute recency and a ``count_<name>`` for each lookback window, per device and exchange."""
    age = run.unixtime - col("request_unixtime")
    return week.groupBy("ifa", "exchange").agg(
        *(
            count_if(age <= span).alias(f"count_{name}")
            for name, span in lookbacks.items()
        ),
        F.min(age).alias("seconds_since_last"),
    )


def compute_decayed_counts(
    week: DataFrame, run: RunInstant, half_life: int = DAY
) -> DataFrame:
    """Compute exponentially decayed counts per device and ad unit (``half_life`` in seconds)."""
    weight = F.pow(0.5, (run.unixtime - col("request_unixtime")) / half_life)
    adunit_counts = week.groupBy("ifa", "adunit").agg(
        count("*").alias("impressions"), F.sum(weight).alias("exposure")
    )
    device_total = F.sum("exposure").over(Window.partitionBy("ifa"))
    return adunit_counts.withColumn(
        "exposure_share", try_divide("exposure", device_total)
    )


def compute_rolling_daily_counts(history: DataFrame, days: int = 7) -> DataFrame:
    """Compute exposure over the trailing ``days`` days per device and day, including inactive days.

    Distinct apps are counted with a sum instead of a collected set. Each daily app record is valid
    until the app's next record or until it leaves the window, so each app counts once per day.
    """
    next_active_day = lead("day_start").over(
        Window.partitionBy("ifa", "app_id").orderBy("day_start")
    )
    valid_days = coalesce((next_active_day - col("day_start")) / DAY, lit(days))
    app_aggs = [
        count(when(col("stands_for") > age, col("app_id"))) for age in range(days)
    ]
    active_days = (
        history.groupBy("ifa", "app_id", "day_start")
        .count()
        .withColumn("stands_for", valid_days)
        .groupBy("ifa", "day_start")
        .agg(F.sum("count").alias("impressions"), array(*app_aggs).alias("apps_by_age"))
    )
    return (
        active_days.select("*", posexplode("apps_by_age").alias("age", "apps"))
        .groupBy("ifa", (col("day_start") + col("age") * DAY).alias("day_start"))
        .agg(
            sum_if(col("age") == 0, "impressions").alias("count_1d"),
            F.sum("impressions").alias(f"count_{days}d"),
            count("*").alias(f"active_days_{days}d"),
            F.sum("apps").alias(f"apps_{days}d"),
        )
    )


def sessionize(week: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per device and session. Inactivity over ``gap`` seconds ends a session."""
    session_slots = with_group_aggregates(
        aggregate_time_slots(week, ["ifa", "app_id"], "request_unixtime", gap),
        ["ifa", "slot"],
        {"slot_first": F.min("first_seen"), "slot_last": F.max("last_seen")},
        refine=lambda slots: assign_session_numbers(
            slots, "ifa", gap, "slot_first", "slot_last"
        ),
    )
    return (
        session_slots.groupBy("ifa", col("spell").alias("session_number"))
        .agg(
            F.min("first_seen").alias("session_start"),
            F.max("last_seen").alias("session_end"),
            F.sum("events").alias("impressions"),
            count_distinct("app_id").alias("apps"),
        )
        .select(
            "ifa",
            "session_start",
            "session_end",
            "session_number",
            "impressions",
            "apps",
        )
    )


def get_top_apps(week: DataFrame, n: int = 3) -> DataFrame:
    """Return each device's top ``n`` apps by impression count, with their impression share."""
    app_counts = (
        week.filter(col("app_id").isNotNull())
        .groupBy("ifa", "app_id")
        .agg(
            count("*").alias("impressions"),
            F.max("request_unixtime").alias("last_seen"),
        )
    )
    order_by = [desc("impressions"), desc("last_seen"), asc("app_id")]
    top_apps = top_with_totals(
        app_counts,
        ["ifa"],
        order_by,
        n,
        totals={"total": col("impressions")},
        rank="app_rank",
    )
    share = (col("impressions") / col("total")).alias("share")
    return top_apps.select(
        "ifa", "app_rank", "app_id", "impressions", "last_seen", share
    )
