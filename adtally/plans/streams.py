"""Plans that replay the stored tables through the streaming jobs in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.plans.inputs import DEFAULT_RUN
from adtally.schedule import RunInstant
from adtally.sinks.scratch import Workspace
from adtally.streaming.devices import DeviceLifetimes, DocumentUpserts, WindowCounts
from adtally.streaming.events import ClickMatches, UniqueLines
from adtally.streaming.replay import replay
from adtally.streaming.windows import ClosedDayCounts, SlidingExchangeCounts

FIRST_SCHEDULED_RUN = RunInstant.parse("2024-12-22T00:05:00")
LAST_SCHEDULED_RUN = RunInstant.parse("2025-01-07T23:50:00")


def stream_window_counts(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Update the flat seven-day counts as impression files arrive."""
    return replay(WindowCounts(spark, _create_stream_folder(spark), run), data_dir)


def stream_document_upserts(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Upsert documents and TTLs for only the devices in each micro-batch."""
    return replay(DocumentUpserts(spark, _create_stream_folder(spark), run), data_dir)


def stream_device_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each device's store record is created, has its TTL extended and expires."""
    return replay(DeviceLifetimes(spark, _create_stream_folder(spark)), data_dir)


def stream_sliding_exchange_counts(
    spark: SparkSession,
    data_dir: str,
    first_run: RunInstant = FIRST_SCHEDULED_RUN,
    last_run: RunInstant = LAST_SCHEDULED_RUN,
) -> DataFrame:
    """Compute volume and spend per exchange over a seven-day window sliding every 15 minutes."""
    job = SlidingExchangeCounts(
        spark, _create_stream_folder(spark), first_run, last_run
    )
    return replay(job, data_dir)


def stream_closed_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each device's daily counts once the two-day allowed lateness has passed."""
    return replay(ClosedDayCounts(spark, _create_stream_folder(spark)), data_dir)


def stream_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered impressions in the exchange feed."""
    return replay(UniqueLines(spark, _create_stream_folder(spark)), data_dir)


def stream_click_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the click and impression streams, matching clicks up to an hour after the impression."""
    return replay(ClickMatches(spark, _create_stream_folder(spark)), data_dir)


def _create_stream_folder(spark: SparkSession) -> str:
    return Workspace(spark, "stream").root
