"""Streaming counts over event-time windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from adtally.features.eligibility import filter_eligible
from adtally.functions.columns import zero_if_null
from adtally.functions.times import arrival_delay_days
from adtally.schedule import DAY, WEEK, RunInstant, Schedule
from adtally.streaming.job import AD_COLUMNS, StreamJob

# The watermark starts at the Unix epoch and would drop earlier events. Shift event time forward
# by a whole number of days so that every date falls after the epoch.
_EPOCH_SHIFT = 720_000 * DAY


@dataclass
class SlidingExchangeCounts(StreamJob):
    """Compute 7-day volume and spend per exchange for each run from ``first_run`` to ``last_run``.

    A row falls in hundreds of sliding windows but is aggregated once, into a pane of rows that
    share the same windows. State size is bounded by the schedule, regardless of traffic volume.
    """

    unused_columns = (*AD_COLUMNS, "partition_date", "request_id")

    first_run: RunInstant
    last_run: RunInstant
    period: int = Schedule.period

    def start(self, impressions_df: DataFrame) -> list[StreamingQuery]:
        schedule = Schedule(self.period, offset=self.first_run.unixtime)
        first_run = lit(self.first_run.unixtime)
        last_run = lit(self.last_run.unixtime)
        event_time = col("request_unixtime")
        panes_df = (
            filter_eligible(impressions_df)
            .filter(event_time.between(self.first_run.window_start, last_run))
            .groupBy(
                "exchange",
                schedule.next_run(greatest(event_time, first_run)).alias("enters"),
                (
                    schedule.latest_run(least(event_time + WEEK, last_run))
                    + self.period
                ).alias("leaves"),
            )
            .agg(
                count("*").alias("impressions"),
                zero_if_null(F.sum("price_micros")).alias("spend"),
            )
        )
        return [self._each_batch(panes_df, "complete", self._store)]

    def read(self) -> DataFrame:
        return self._table("windows", "run_unixtime", "exchange").read()

    def _store(self, panes_df: DataFrame, batch_id: int) -> None:
        """Write window totals as a running sum of pane deltas, forward-filled across runs."""
        measures = ("impressions", "spend")
        boundaries = explode(create_map(lit(1), "enters", lit(-1), "leaves"))
        exchange_window = Window.partitionBy("exchange").orderBy("since")
        run_times = sequence("since", col("until") - self.period, lit(self.period))
        windows_df = (
            panes_df.select("*", boundaries.alias("sign", "since"))
            .repartition("exchange")
            .groupBy("exchange", "since")
            .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in measures))
            .withColumns({name: F.sum(name).over(exchange_window) for name in measures})
            .withColumn("until", lead("since").over(exchange_window))
            .filter(col("impressions") > 0)
            .select(explode(run_times).alias("run_unixtime"), "exchange", *measures)
        )
        self._table("windows", "run_unixtime", "exchange").replace(windows_df, batch_id)


@dataclass
class ClosedDayCounts(StreamJob):
    """Count impressions per device, exchange and day, appending each day once its window closes.

    Files must arrive in ``partition_date`` order. Future-dated rows are dropped so that clock skew
    cannot advance the watermark. Rows more than ``lateness_days`` late are always excluded, so the
    counts are independent of batch boundaries. State is kept only for open windows.
    """

    needs_arrival_order = True
    unused_columns = (*AD_COLUMNS, "request_id", "price_micros")

    lateness_days: int = 2

    def start(self, impressions_df: DataFrame) -> list[StreamingQuery]:
        event_time = greatest("request_unixtime", lit(-_EPOCH_SHIFT)) + _EPOCH_SHIFT
        counts_df = (
            filter_eligible(impressions_df)
            .withColumn("days_late", arrival_delay_days())
            .filter(col("days_late") >= 0)
            .withColumn("requested", timestamp_seconds(event_time))
            .select("ifa", "exchange", "requested", "days_late")
            .withWatermark("requested", f"{self.lateness_days} days")
            .groupBy("ifa", "exchange", window("requested", "1 day"))
            .agg(count_if(col("days_late") <= self.lateness_days).alias("impressions"))
            .filter(col("impressions") > 0)
            .withColumn("day_start", unix_seconds("window.start") - _EPOCH_SHIFT)
        )
        return [
            self._append(
                counts_df.select("ifa", "exchange", "day_start", "impressions"), "days"
            )
        ]

    def read(self) -> DataFrame:
        schema = "ifa string, exchange string, day_start bigint, impressions bigint"
        return self._appended("days", schema)
