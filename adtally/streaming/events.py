"""Deduplicated event streams: parsed messages and clicks joined to impressions.

By default there is no watermark, so late rows are never dropped and state is unbounded. Set
``remember_for`` (e.g. ``"7 days"``) to limit state retention. Retention uses processing time
because some event timestamps are years in the future and would evict all state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, current_timestamp, explode, expr
from pyspark.sql.streaming import StreamingQuery

from adtally.features.eligibility import filter_eligible
from adtally.features.responses import CLICK_WINDOW, clicks
from adtally.functions.times import period_number
from adtally.sources.exchange_lines import OK, parse_lines, require_request_id
from adtally.sources.tables import IMPRESSION_COLUMNS, SCHEMAS, to_ddl
from adtally.streaming.job import AD_COLUMNS, StreamJob

# Messages that match on these fields are duplicates of the same impression.
DEDUP_KEYS = ("request_id", "request_unixtime", "ifa", "exchange", "app_id")


@dataclass
class UniqueLines(StreamJob):
    """Deduplicate impressions from the message feed and quarantine invalid lines."""

    inputs = ("exchange_lines",)

    remember_for: str | None = None

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        parsed_df = require_request_id(parse_lines(lines_df, DEDUP_KEYS))
        valid_df = parsed_df.filter(col("status") == OK).select(*DEDUP_KEYS)
        batch_deduped_df = _deduplicate_arrow_batches(
            valid_df, self.remember_for, "read_at"
        )
        deduped_df = _deduplicate_stream(batch_deduped_df, "read_at").select(
            *DEDUP_KEYS
        )
        invalid_df = parsed_df.filter(col("status") != OK).select(
            *lines_df.columns, "status"
        )
        return [
            self._append(deduped_df, "impressions"),
            self._append(invalid_df, "quarantine"),
        ]

    def read(self) -> DataFrame:
        schema = to_ddl({name: IMPRESSION_COLUMNS[name] for name in DEDUP_KEYS})
        return self._appended("impressions", schema)

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their ``status``."""
        return self._appended(
            "quarantine", f"{SCHEMAS['exchange_lines']}, status string"
        )


@dataclass
class ClickMatches(StreamJob):
    """Match clicks to impressions with a stream-stream join, regardless of arrival order.

    Impressions are by far the larger side, so they are held only in the join state and duplicates
    are dropped from the much smaller join output. Clicks are deduplicated before the join to avoid
    a many-to-many fan-out when both sides are redelivered. The join key includes a time bucket to
    limit skew from heavily reused request IDs.
    """

    inputs = ("impressions", "ad_responses")
    unused_columns = (*AD_COLUMNS, "partition_date", "price_micros")

    remember_for: str | None = None
    within: int = CLICK_WINDOW

    def start(
        self, impressions_df: DataFrame, responses_df: DataFrame
    ) -> list[StreamingQuery]:
        eligible_df = (
            filter_eligible(impressions_df)
            .filter(col("request_id").isNotNull())
            .select("request_id", "request_unixtime", "ifa", "exchange")
            .transform(_deduplicate_arrow_batches, self.remember_for, "shown_read_at")
            .withColumn("slot", period_number("request_unixtime", self.within))
        )
        click_slot = period_number("response_unixtime", self.within)
        clicks_df = (
            clicks(responses_df)
            .select("response_id", "request_id", "response_unixtime")
            .transform(_deduplicate_arrow_batches, self.remember_for, "click_read_at")
            .transform(_deduplicate_stream, "click_read_at")
            .withColumn("slot", explode(array(click_slot, click_slot - 1)))
        )
        delay = col("response_unixtime") - col("request_unixtime")
        matches_df = eligible_df.join(clicks_df, ["request_id", "slot"]).filter(
            delay.between(0, self.within)
        )
        columns = [
            "response_id",
            "request_id",
            "ifa",
            "exchange",
            delay.alias("delay_seconds"),
        ]
        if self.remember_for:
            ttl = expr(f"INTERVAL {self.remember_for}")
            read_at = col("shown_read_at")
            matches_df = matches_df.filter(
                col("click_read_at").between(read_at - ttl, read_at + ttl)
            )
            columns.append(read_at)
        deduped_df = _deduplicate_stream(matches_df.select(*columns), "shown_read_at")
        return [self._append(deduped_df.drop("shown_read_at"), "matches")]

    def read(self) -> DataFrame:
        return self._appended(
            "matches",
            "response_id bigint, request_id bigint, ifa string, exchange string, "
            "delay_seconds bigint",
        )


def _deduplicate_arrow_batches(
    rows: DataFrame, remember_for: str | None, clock: str
) -> DataFrame:
    """Deduplicate each Arrow batch. With ``remember_for``, add a watermarked ``clock`` timestamp.

    Streaming joins and ``dropDuplicates`` have no map-side combine, and aggregations are stateful.
    Without this step, every copy of a redelivered message would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    deduped_df = rows.mapInArrow(deduplicate_batches, rows.schema)
    if not remember_for:
        return deduped_df
    return deduped_df.withColumn(clock, current_timestamp()).withWatermark(
        clock, remember_for
    )


def _deduplicate_stream(rows: DataFrame, clock: str) -> DataFrame:
    """Deduplicate within the watermark if the ``clock`` column exists, otherwise globally."""
    if clock not in rows.columns:
        return rows.dropDuplicates()
    return rows.dropDuplicatesWithinWatermark(rows.drop(clock).columns)
