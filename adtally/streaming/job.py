"""Base class for streaming jobs, each of which keeps its tables and checkpoints in one folder."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.session import overridden, small_scans, state_settings
from adtally.sinks.versioned_table import VersionedTable
from adtally.sources.tables import SCHEMAS

# Impression columns that describe ad placement and targeting.
AD_COLUMNS = (
    "ad_placement",
    "ad_format_type",
    "app_id",
    "activity",
    "traffic_type",
    "os",
)


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of ``table``.

    If the source is partitioned, at least one partition must exist when the stream is defined.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(source_dir)
    )


@dataclass
class StreamJob(ABC):
    """A streaming job that resumes from its checkpoints when restarted with the same ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it
    processes all available files and exits, which suits scheduled runs.
    """

    # Input table names, in the order of the arguments to ``start``.
    inputs: ClassVar[tuple[str, ...]] = ("impressions",)
    needs_arrival_order: ClassVar[bool] = False
    # Columns that may be missing from the input files.
    unused_columns: ClassVar[tuple[str, ...]] = ()

    spark: SparkSession
    folder: str
    _: KW_ONLY
    interval: str | None = None

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the streaming queries without blocking."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed micro-batch."""

    def process(self, *streams: DataFrame) -> None:
        """Start the queries and await termination. If one query fails, all are stopped."""
        # A scan task buffers the groups of all its input rows, so large batches need many tasks.
        with small_scans(self.spark):
            queries = self.start(*streams)
            try:
                while not all(
                    [query.awaitTermination(timeout=10) for query in queries]
                ):
                    continue
            finally:
                for query in queries:
                    query.stop()

    def _table(self, name: str, *keys: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", keys)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.folder}/checkpoints/{name}"
        with overridden(self.spark, state_settings(self.spark)):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def _append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append to a Parquet sink whose commit log provides exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._start(writer, name)

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _each_batch(
        self,
        agg_df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
        reads_replays: bool = False,
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch of a streaming aggregation and its batch ID.

        Aggregation state is committed only when a batch is fully consumed. A no-op write forces
        this, unless ``reads_replays`` says that ``write_batch`` consumes even replayed batches.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                if not reads_replays:
                    batch_df.write.format("noop").mode("append").save()
                write_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return self._start(
            agg_df.writeStream.outputMode(mode).foreachBatch(process_batch), "state"
        )
