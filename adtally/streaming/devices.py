"""Per-device tables updated after every micro-batch of impressions.

State is keyed by aggregation group rather than by device. This allows partial aggregation before
the shuffle and distributes a hot device's state across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from adtally.features.counts import COUNT_KEYS, count_impressions
from adtally.features.documents import build_device_documents
from adtally.features.eligibility import get_exposures
from adtally.operators.spells import merge_slots_into_sessions, aggregate_time_slots
from adtally.operators.ttl import full_ttl_seconds
from adtally.schedule import RunInstant
from adtally.session import rebind_to_session
from adtally.streaming.job import AD_COLUMNS, StreamJob

_UNUSED_COLUMNS = ("os", "partition_date", "request_id", "price_micros")


@dataclass
class WindowCounts(StreamJob):
    """Maintain flat counts for the window of ``run``, upserting changed groups in each batch."""

    unused_columns = _UNUSED_COLUMNS

    run: RunInstant

    def start(self, impressions_df: DataFrame) -> list[StreamingQuery]:
        counts_df = count_impressions(get_exposures(impressions_df, self.run))
        return [
            self._each_batch(
                counts_df, "update", self._table("counts", *COUNT_KEYS).upsert
            )
        ]

    def read(self) -> DataFrame:
        return self._table("counts", *COUNT_KEYS).read()


@dataclass
class DocumentUpserts(StreamJob):
    """Maintain feature documents for ``run``, rebuilding them for each batch's affected devices."""

    unused_columns = _UNUSED_COLUMNS

    run: RunInstant

    def start(self, impressions_df: DataFrame) -> list[StreamingQuery]:
        counts_df = count_impressions(get_exposures(impressions_df, self.run))
        return [self._each_batch(counts_df, "update", self._store, reads_replays=True)]

    def read(self) -> DataFrame:
        return self._table("documents", "ifa").read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_table = self._table("counts", *COUNT_KEYS)
        # The device lookup consumes the entire batch, even when replaying one already written.
        devices_df = batch_df.select("ifa").distinct()
        counts_df = counts_table.read(
            only=devices_df, pending=rebind_to_session(self.spark, batch_df)
        )
        self._table("documents", "ifa").upsert(
            build_device_documents(counts_df, self.run), batch_id
        )
        counts_table.upsert(batch_df, batch_id)


@dataclass
class DeviceLifetimes(StreamJob):
    """Track the intervals during which each device had a record in the store.

    Each batch recomputes all lifetimes of the affected devices, so a late event can merge two.
    """

    unused_columns = (*AD_COLUMNS, *_UNUSED_COLUMNS)

    lifetime: int = full_ttl_seconds()

    def start(self, impressions_df: DataFrame) -> list[StreamingQuery]:
        slots_df = aggregate_time_slots(
            get_exposures(impressions_df), ["ifa"], "request_unixtime", self.lifetime
        )
        return [self._each_batch(slots_df, "update", self._store)]

    def read(self) -> DataFrame:
        return self._table("lifetimes", "ifa").read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        slots_table = self._table("slots", "ifa", "slot")
        slots_table.upsert(batch_df, batch_id)
        slots_df = slots_table.read(only=batch_df.select("ifa").distinct())
        lifetimes_df = merge_slots_into_sessions(slots_df, "ifa", self.lifetime).select(
            "ifa",
            "first_seen",
            "last_seen",
            (col("last_seen") + self.lifetime).alias("expires_unixtime"),
            col("events").alias("impressions"),
        )
        self._table("lifetimes", "ifa").upsert(lifetimes_df, batch_id)
