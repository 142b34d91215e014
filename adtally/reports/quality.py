"""Data quality reports on dropped, duplicate and late-arriving rows and on stale features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from adtally.features.eligibility import (
    failed_rule,
    is_in_app,
    filter_eligible,
    with_exchange_allowed,
)
from adtally.functions.columns import sum_if
from adtally.functions.devices import (
    ID_LENGTH,
    normalize_device_id,
    is_hex_device,
    is_valid_device,
)
from adtally.functions.times import arrival_delay_days, day_start, period_number
from adtally.operators.joins import with_group_aggregates
from adtally.operators.lookback import Lookback
from adtally.operators.ttl import LOAD_DELAY_MINUTES
from adtally.schedule import MINUTE, WEEK, RunInstant, Schedule
from adtally.sources.tables import IMPRESSION_COLUMNS

DRIFT_DIMENSIONS = ("exchange", "adunit", "activity", "app_id")


def filter_funnel(impressions: DataFrame, run: RunInstant) -> DataFrame:
    """Count rows and devices by arrival day, exchange and ``outcome`` (failed rule or ``kept``)."""
    outcome = coalesce(failed_rule(run), lit("kept")).alias("outcome")
    return impressions.groupBy("partition_date", "exchange", outcome).agg(
        count("*").alias("impressions"), count_distinct("ifa").alias("devices")
    )


def exchange_rule_outcomes(
    impressions: DataFrame, rules: DataFrame, run: RunInstant
) -> DataFrame:
    """Count allowed and blocked impressions per exchange and day.

    Uses the effective-dated ``rules`` instead of the static allow-list.
    """
    candidates = impressions.filter(run.covers() & is_in_app() & is_valid_device())
    is_allowed = col("is_allowed")
    return (
        with_exchange_allowed(candidates, rules)
        .groupBy("exchange", day_start("request_unixtime").alias("day_start"))
        .agg(
            count_if(is_allowed).alias("allowed"),
            count_if(~is_allowed).alias("blocked"),
            count_distinct(when(is_allowed, col("ifa"))).alias("allowed_devices"),
        )
    )


def device_id_variants(impressions: DataFrame) -> DataFrame:
    """Count rows, rows failing the ID length check and raw variants per normalized device ID."""
    return (
        impressions.groupBy("ifa")
        .count()
        .groupBy(normalize_device_id().alias("device"))
        .agg(
            F.sum("count").alias("impressions"),
            sum_if(length("ifa") != ID_LENGTH, "count").alias("recovered"),
            count("*").alias("spellings"),
        )
        .filter(is_hex_device("device"))
    )


def redelivery_counts(impressions: DataFrame, run: RunInstant) -> DataFrame:
    """Count eligible rows before and after deduplication, per device, exchange and day.

    Duplicates are rows that match on every impression column, ignoring the arrival date.
    """
    dedup_columns = [name for name in IMPRESSION_COLUMNS if name != "partition_date"]
    return (
        filter_eligible(impressions, run)
        .groupBy(*dedup_columns)
        .count()
        .groupBy("ifa", "exchange", day_start("request_unixtime").alias("day_start"))
        .agg(F.sum("count").alias("deliveries"), count("*").alias("impressions"))
    )


def arrival_delays(impressions: DataFrame, max_days: int = 7) -> DataFrame:
    """Count rows per exchange and ``days_late``, with the cumulative share of arrivals.

    Future-dated rows go in bucket -1 and are excluded from the share. Delays over ``max_days``
    go in bucket ``max_days + 1``.
    """
    delay = col("delay")
    days_late = (
        when(delay < 0, -1).when(delay > max_days, max_days + 1).otherwise(delay)
    )
    histogram = (
        impressions.withColumn("delay", arrival_delay_days())
        .groupBy("exchange", days_late.cast("int").alias("days_late"))
        .agg(count("*").alias("impressions"))
    )
    is_valid_delay = col("days_late") >= 0
    arrived_count = F.sum(when(is_valid_delay, col("impressions")))
    window = Window.partitionBy("exchange")
    cumulative_share = arrived_count.over(
        window.orderBy("days_late")
    ) / arrived_count.over(window)
    return histogram.withColumn("arrived_share", when(is_valid_delay, cumulative_share))


def suspicious_devices(
    week: DataFrame,
    min_apps: int = 20,
    min_peak_minute: int = 12,
    min_share: float = 0.05,
) -> DataFrame:
    """Return devices that reach the app count, impressions per minute or traffic share limit."""
    minute_count = when(col("minute").isNotNull(), col("count"))
    minute_and_app_counts = (
        week.withColumn("minute", period_number("request_unixtime", MINUTE))
        .groupingSets([["ifa", "minute"], ["ifa", "app_id"]], "ifa", "minute", "app_id")
        .count()
    )
    total_impressions = minute_and_app_counts.select(F.sum(minute_count)).scalar()
    return (
        minute_and_app_counts.groupBy("ifa")
        .agg(
            F.sum(minute_count).alias("impressions"),
            count("app_id").alias("apps"),
            F.max(minute_count).alias("peak_minute"),
        )
        .withColumn("traffic_share", col("impressions") / total_impressions)
        .filter(
            (col("apps") >= min_apps)
            | (col("peak_minute") >= min_peak_minute)
            | (col("traffic_share") >= min_share)
        )
    )


def weekly_drift(
    history: DataFrame, run: RunInstant, dimensions: Sequence[str] = DRIFT_DIMENSIONS
) -> DataFrame:
    """Compute week-over-week distribution drift (total variation distance) per dimension."""

    def unpivot_dimensions(values: Sequence[Column]) -> Column:
        dimension_map = map_from_arrays(lit(list(dimensions)), array(*values))
        return explode(dimension_map).alias("dimension", "value")

    in_last_two_weeks = col("request_unixtime").between(
        run.window_start - WEEK, run.unixtime
    )
    unpivoted = history.filter(in_last_two_weeks).select(
        unpivot_dimensions([col(name).cast("string") for name in dimensions]),
        run.covers().alias("is_current"),
    )
    # Placeholders count toward neither week and keep every dimension in the report on empty input.
    placeholders = history.sparkSession.range(1, numPartitions=1).select(
        unpivot_dimensions([lit(None).cast("string")] * len(dimensions))
    )
    counts = (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dimension", "value")
        .agg(
            count_if("is_current").alias("now"),
            count_if(~col("is_current")).alias("then"),
        )
    )
    totals = {"all_now": F.sum("now"), "all_then": F.sum("then")}
    share_diff = F.abs(try_divide("now", "all_now") - try_divide("then", "all_then"))
    return (
        with_group_aggregates(counts, ["dimension"], totals)
        .groupBy("dimension")
        .agg(
            (F.sum(share_diff) / 2).alias("distance"),
            count_if((col("now") > 0) & (col("then") == 0)).alias("new_values"),
            count_if((col("now") == 0) & (col("then") > 0)).alias("lost_values"),
        )
    )


def served_staleness(
    history: DataFrame,
    schedule: Schedule,
    load_delay: int = LOAD_DELAY_MINUTES * MINUTE,
) -> DataFrame:
    """Report how often the served count differed from the actual count, per day and exchange.

    For each request, a marker event is added to the device's timeline at the time the run that
    served it became available. The run's count is computed at the marker and forward-filled to
    later requests. The timeline has one row per device and second, with exchanges in an array.
    """
    request_time = col("request_unixtime")
    load_time = schedule.latest_run(request_time - load_delay) + load_delay
    request = struct(request_time.alias("time"), "exchange", lit(1).alias("shown"))
    marker = struct(
        load_time.alias("time"), lit("").alias("exchange"), lit(0).alias("shown")
    )
    timeline = (
        history.select("ifa", inline(array(request, marker)))
        .groupBy("ifa", "time", "exchange")
        .agg(F.sum("shown").alias("shown"))
        .groupBy("ifa", "time")
        .agg(
            F.sum("shown").alias("total"),
            (F.min("shown") == 0).alias("is_marker"),
            collect_list(struct("exchange", "shown")).alias("exchanges"),
        )
    )
    shown = col("shown")
    served = col("served")
    actual = col("actual")
    lookback = Lookback("ifa", "time", reach=WEEK + load_delay + schedule.period)
    windowed_counts = lookback.apply(
        timeline,
        actual=lookback.total("total", WEEK, 1),
        loaded=lookback.total("total", WEEK + load_delay, load_delay),
        served=lookback.latest(when(col("is_marker"), col("loaded"))),
    )
    return (
        windowed_counts.select("time", served, actual, inline("exchanges"))
        .filter(shown > 0)
        .groupBy(day_start("time").alias("day_start"), "exchange")
        .agg(
            F.sum(shown).alias("impressions"),
            sum_if(served != actual, shown).alias("stale"),
            sum_if((served == 0) & (actual > 0), shown).alias("unknown_device"),
            F.sum(shown * F.abs(served - actual)).alias("total_error"),
        )
    )
